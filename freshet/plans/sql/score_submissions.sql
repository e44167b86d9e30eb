-- Completeness, validity, loss and rank of every submitted forecast set.
WITH r AS (SELECT DISTINCT site_id, issue_date FROM forecast_requests),
f AS (SELECT DISTINCT s.*, r.site_id IS NOT NULL AS wanted,
             coalesce(isfinite(volume_10) AND isfinite(volume_50) AND isfinite(volume_90), false) AS fine
      FROM submitted_forecasts s LEFT JOIN r USING (site_id, issue_date)),
l AS (SELECT f.*, CASE WHEN wanted AND fine THEN 2 * (
               greatest(0.1 * (v.volume - volume_10), -0.9 * (v.volume - volume_10))
             + greatest(0.5 * (v.volume - volume_50), -0.5 * (v.volume - volume_50))
             + greatest(0.9 * (v.volume - volume_90), -0.1 * (v.volume - volume_90))) / 3 END AS loss
      FROM f LEFT JOIN seasonal_volume v ON v.site_id = f.site_id AND v.year = year(f.issue_date)),
s AS (SELECT submission, (SELECT count(*) FROM r) - count(*) FILTER (WHERE wanted) AS n_missing,
             count(*) FILTER (WHERE NOT wanted) AS n_extra, count(*) FILTER (WHERE wanted AND NOT fine) AS n_invalid,
             count(loss) AS n_scored, avg(loss) AS score
      FROM l GROUP BY submission)
SELECT *, CAST(row_number() OVER (ORDER BY score ASC NULLS LAST, submission) AS INTEGER) AS rank FROM s
