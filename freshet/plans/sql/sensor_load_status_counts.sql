-- CDEC station-year units 2012..2023 by whether any usable in-window reading exists.
WITH u AS (SELECT station_id, fy FROM /*@station_fy_availability*/
           WHERE station_id IN (SELECT station_id FROM station_meta WHERE network = 'CDEC')),
r AS (SELECT station_id, CAST(timezone('UTC', obs_time) AS DATE) AS d FROM sensor_obs
      WHERE value IS NOT NULL AND value <> -9999),
hit AS (SELECT DISTINCT u.station_id, u.fy FROM u JOIN r ON r.station_id = u.station_id
          AND r.d BETWEEN make_date(u.fy - 1, 10, 1) AND make_date(u.fy, 7, 21))
SELECT CASE WHEN h.station_id IS NULL THEN 'no_data' ELSE 'success' END AS status,
       count(*) AS n_units
FROM u LEFT JOIN hit h USING (station_id, fy) GROUP BY 1
