-- Mean, sample std and count of non-null values per (feature, site) and per feature.
WITH l AS (SELECT * FROM /*@_normalization_long*/)
SELECT feature, site_id, avg(value) AS mean, stddev_samp(value) AS std, count(value) AS n
FROM l GROUP BY feature, site_id
UNION ALL
SELECT feature, CAST(NULL AS VARCHAR), avg(value), stddev_samp(value), count(value)
FROM l GROUP BY feature
