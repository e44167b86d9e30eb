-- Newest complete SNOW WC reading of each request's nearest CDEC station before issue.
WITH req AS (SELECT DISTINCT site_id, issue_date FROM forecast_requests),
p AS (
  SELECT s.site_id, t.station_id,
         2 * 6367.3 * asin(sqrt(least(1.0,
           pow(sin(radians(t.latitude - s.latitude) / 2), 2)
           + cos(radians(s.latitude)) * cos(radians(t.latitude))
             * pow(sin(radians(t.longitude - s.longitude) / 2), 2)))) AS d
  FROM river_sites s CROSS JOIN station_meta t
  WHERE t.network = 'CDEC'
    AND TRY_CAST(trim(replace(t.elevation_ft, ',', '')) AS DOUBLE) >= s.elevation_ft),
n AS (SELECT site_id, station_id FROM (
        SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY d, station_id) AS rk
        FROM p WHERE d < 150) WHERE rk = 1),
l AS (SELECT r.site_id, r.issue_date, n.station_id,
             CAST(r.issue_date AS TIMESTAMPTZ) AS t0
      FROM req r JOIN n USING (site_id)),
rd AS (SELECT station_id, obs_time, value FROM /*@ingest_sensor_readings*/
       WHERE sensor_num = 3 AND station_id IS NOT NULL AND sensor_type IS NOT NULL
         AND obs_time IS NOT NULL AND value IS NOT NULL AND fy IS NOT NULL
         AND in_window IS NOT NULL),
m AS (SELECT l.site_id, l.issue_date, l.station_id, max(rd.obs_time) AS obs_time
      FROM l LEFT JOIN rd ON rd.station_id = l.station_id AND rd.obs_time < l.t0
      GROUP BY ALL)
SELECT m.site_id, m.issue_date, m.station_id, m.obs_time, rd.value
FROM m LEFT JOIN rd ON rd.station_id = m.station_id AND rd.obs_time = m.obs_time
