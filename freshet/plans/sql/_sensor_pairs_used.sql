-- The ten nearest fenced, well-reporting CDEC station and sensor pairs of each request.
WITH req AS (SELECT DISTINCT site_id, issue_date FROM forecast_requests),
cand AS (
  SELECT * FROM (
    SELECT s.site_id, t.station_id,
           2 * 6367.3 * asin(sqrt(least(1.0,
             pow(sin(radians(t.latitude - s.latitude) / 2), 2)
             + cos(radians(s.latitude)) * cos(radians(t.latitude))
               * pow(sin(radians(t.longitude - s.longitude) / 2), 2)))) AS d
    FROM river_sites s CROSS JOIN station_meta t
    WHERE t.network = 'CDEC'
      AND TRY_CAST(trim(replace(t.elevation_ft, ',', '')) AS DOUBLE) >= s.elevation_ft)
  WHERE d <= 150),
rd AS (SELECT station_id, sensor_num, sensor_type, value, CAST(timezone('UTC', obs_time) AS DATE) AS day
       FROM /*@ingest_sensor_readings*/ WHERE value IS NOT NULL),
keys AS (SELECT DISTINCT c.station_id, r.issue_date FROM req r JOIN cand c USING (site_id)),
win AS (SELECT k.issue_date, rd.* FROM keys k JOIN rd ON rd.station_id = k.station_id
          AND rd.day BETWEEN k.issue_date - INTERVAL 30 DAY AND k.issue_date - INTERVAL 1 DAY),
q AS (SELECT station_id, sensor_num, issue_date, quantile_cont(value, 0.25) AS q1,
             quantile_cont(value, 0.75) AS q3
      FROM win GROUP BY ALL),
ps AS (SELECT w.station_id, w.sensor_num, w.issue_date, avg(value) AS m, count(*) AS n,
              max(sensor_type) AS sensor_type
       FROM win w JOIN q USING (station_id, sensor_num, issue_date)
       WHERE value BETWEEN q1 - 2 * (q3 - q1) AND q3 + 2 * (q3 - q1)
       GROUP BY ALL HAVING count(*) >= 27),
rk AS (SELECT r.site_id, r.issue_date, c.station_id, c.d, ps.sensor_num, ps.sensor_type, ps.m,
              row_number() OVER (PARTITION BY r.site_id, r.issue_date
                                 ORDER BY c.d, c.station_id, ps.sensor_num) AS rn
       FROM req r JOIN cand c USING (site_id)
       JOIN ps ON ps.station_id = c.station_id AND ps.issue_date = r.issue_date)
SELECT * FROM rk WHERE rn <= 10
