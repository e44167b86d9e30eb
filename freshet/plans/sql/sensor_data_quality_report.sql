-- Per station and water year: raw rows, missing, dates, out-of-window rows, duplicate keys.
WITH r AS (SELECT *, CAST(timezone('UTC', obs_time) AS DATE) AS d FROM sensor_obs),
f AS (SELECT *, CAST(year(d) + CASE WHEN month(d) >= 10 THEN 1 ELSE 0 END AS INTEGER) AS fy FROM r),
a AS (SELECT station_id, fy, count(*) AS n_rows,
             count(*) FILTER (WHERE value IS NULL OR value = -9999) AS n_missing,
             min(d) AS min_date, max(d) AS max_date,
             count(*) FILTER (WHERE d < make_date(fy - 1, 10, 1) OR d > make_date(fy, 7, 21)) AS n_outside,
             count(*) - count(DISTINCT (sensor_num, obs_time)) AS n_dup_keys
      FROM f GROUP BY station_id, fy)
SELECT station_id, fy, n_rows, n_missing, min_date, max_date, n_outside, n_dup_keys,
       n_missing = 0 AND n_outside = 0 AND n_dup_keys = 0 AS ok
FROM a
