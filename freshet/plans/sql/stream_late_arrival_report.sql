-- Per water year and network: rows, rows loaded over a day after observation, largest lag.
WITH r AS (SELECT s.*, m.network, CAST(timezone('UTC', s.obs_time) AS DATE) AS d,
                  epoch(s.loaded_at) - epoch(s.obs_time) AS lag_s
           FROM sensor_obs s LEFT JOIN station_meta m USING (station_id))
SELECT CAST(year(d) + CASE WHEN month(d) >= 10 THEN 1 ELSE 0 END AS INTEGER) AS fy, network,
       count(*) AS n_rows, count(*) FILTER (WHERE lag_s > 86400) AS n_late,
       CAST(floor(max(lag_s) / 86400) AS BIGINT) AS max_lag_days
FROM r GROUP BY ALL
