-- Loss of each submission per site beside that of the baseline on the same requests.
WITH f AS (
  SELECT DISTINCT s.* FROM submitted_forecasts s SEMI JOIN forecast_requests r USING (site_id, issue_date)
  WHERE isfinite(volume_10) AND isfinite(volume_50) AND isfinite(volume_90)),
l AS (
  SELECT f.submission, f.site_id, unnest([f.volume_10, f.volume_50, f.volume_90]) AS mine,
         unnest([b.volume_10, b.volume_50, b.volume_90]) AS other, unnest([0.1, 0.5, 0.9]) AS q, v.volume AS a
  FROM f JOIN /*@moving_average_forecast*/ b ON b.site_id = f.site_id AND b.issue_date = f.issue_date
  JOIN seasonal_volume v ON v.site_id = f.site_id AND v.year = year(f.issue_date) AND v.volume IS NOT NULL)
SELECT submission, site_id, count(*) // 3 AS n, avg(2 * greatest(q * (a - mine), (q - 1) * (a - mine))) AS loss,
       avg(2 * greatest(q * (a - other), (q - 1) * (a - other))) AS reference_loss,
       1 - avg(greatest(q * (a - mine), (q - 1) * (a - mine))) / nullif(avg(greatest(q * (a - other), (q - 1) * (a - other))), 0)
         AS skill
FROM l GROUP BY submission, site_id
