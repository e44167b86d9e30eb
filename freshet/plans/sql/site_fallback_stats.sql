-- Per-site mean, sample std and count of non-null seasonal volumes.
SELECT site_id, avg(volume) AS mean, stddev_samp(volume) AS std, count(volume) AS n
FROM seasonal_volume
GROUP BY site_id
HAVING count(volume) > 0
