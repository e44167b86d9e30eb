-- Coverage and validity of the baseline against the distinct requests.
WITH r AS (SELECT DISTINCT site_id, issue_date FROM forecast_requests),
f AS (SELECT * FROM /*@moving_average_forecast*/),
c AS (
  SELECT (SELECT count(*) FROM r) AS n_requests,
         (SELECT count(*) FROM r WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.site_id = r.site_id
                                                    AND f.issue_date = r.issue_date)) AS n_missing,
         (SELECT count(*) FROM f WHERE volume_10 IS NULL OR volume_50 IS NULL OR volume_90 IS NULL
                                    OR NOT (isfinite(volume_10) AND isfinite(volume_50)
                                            AND isfinite(volume_90))) AS n_invalid,
         (SELECT count(*) FROM f WHERE NOT EXISTS (SELECT 1 FROM r WHERE f.site_id = r.site_id
                                                    AND f.issue_date = r.issue_date)) AS n_extra)
SELECT n_requests, n_missing, n_invalid, n_extra,
       n_missing = 0 AND n_invalid = 0 AND n_extra = 0 AS ok
FROM c
