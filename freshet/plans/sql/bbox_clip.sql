-- Drought-grid cells inside the +-0.5 degree box around each site, with their row counts.
WITH c AS (SELECT lat, lon, count(*) AS n_rows FROM grid_values WHERE product = 'pdsi'
           GROUP BY lat, lon)
SELECT s.site_id, c.lat, c.lon, c.n_rows
FROM river_sites s JOIN c
  ON c.lat BETWEEN s.latitude - 0.5 AND s.latitude + 0.5
 AND c.lon BETWEEN s.longitude - 0.5 AND s.longitude + 0.5
