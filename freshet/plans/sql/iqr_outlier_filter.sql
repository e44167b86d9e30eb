-- Clean readings inside the 1.5 x IQR fence of their station and sensor.
WITH r AS (SELECT station_id, sensor_num, obs_time, value FROM /*@ingest_sensor_readings*/
           WHERE value IS NOT NULL),
q AS (SELECT station_id, sensor_num, quantile_cont(value, 0.25) AS q1,
             quantile_cont(value, 0.75) AS q3 FROM r GROUP BY ALL)
SELECT r.* FROM r JOIN q USING (station_id, sensor_num)
WHERE r.value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
