-- Training rows inside three interquartile ranges per site, target and site attributes scaled.
WITH t AS (SELECT r.*, s.latitude, s.longitude, s.elevation_ft, s.basin_area_km2
           FROM /*@training_set_selection*/ r JOIN river_sites s USING (site_id)),
g AS (SELECT site_id, quantile_cont(volume, 0.25) AS q1, quantile_cont(volume, 0.75) AS q3, avg(volume) AS m,
             stddev_samp(volume) AS s, min(volume) = max(volume) AND count(*) > 1 AS flat
      FROM t GROUP BY site_id),
a AS (SELECT avg(volume) AS vm, stddev_samp(volume) AS vs, avg(latitude) AS ym, stddev_samp(latitude) AS ys,
             avg(longitude) AS xm, stddev_samp(longitude) AS xs, avg(elevation_ft) AS em,
             stddev_samp(elevation_ft) AS es, avg(basin_area_km2) AS bm, stddev_samp(basin_area_km2) AS bs FROM t),
z AS (SELECT t.*, g.flat, q1, q3, (volume - m) / (s + 1e-8) AS zs, (volume - vm) / (vs + 1e-8) AS zg,
             (latitude - ym) / (ys + 1e-8) AS zy, (longitude - xm) / (xs + 1e-8) AS zx,
             (elevation_ft - em) / (es + 1e-8) AS ze, (basin_area_km2 - bm) / (bs + 1e-8) AS zb
      FROM t JOIN g USING (site_id) CROSS JOIN a)
SELECT site_id, issue_date, volume,
       CASE WHEN flat THEN 0 WHEN zs IS NOT NULL THEN greatest(-5, least(5, zs)) END AS target_site,
       CASE WHEN zg IS NOT NULL THEN greatest(-5, least(5, zg)) END AS target_global,
       volume / pow(basin_area_km2, 3) AS target_area,
       CASE WHEN zy IS NOT NULL THEN greatest(-5, least(5, zy)) END AS latitude_z,
       CASE WHEN zx IS NOT NULL THEN greatest(-5, least(5, zx)) END AS longitude_z,
       CASE WHEN ze IS NOT NULL THEN greatest(-5, least(5, ze)) END AS elevation_z,
       CASE WHEN zb IS NOT NULL THEN greatest(-5, least(5, zb)) END AS area_z
FROM z WHERE volume BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
