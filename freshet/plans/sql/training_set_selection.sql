-- Spine rows with a positive seasonal target from 1951 on.
WITH spine AS (
  SELECT s.site_id, make_date(y.forecast_year, m.m, d.d) AS issue_date,
         CAST(y.forecast_year AS INTEGER) AS forecast_year, CAST(m.m AS INTEGER) AS issue_month
  FROM river_sites s
  CROSS JOIN (SELECT DISTINCT forecast_year FROM monthly_flow) y
  CROSS JOIN (SELECT unnest(range(1, 8)) AS m) m
  CROSS JOIN (SELECT unnest([1, 8, 15, 22]) AS d) d
  WHERE s.longitude >= -130 AND m.m <= s.season_end_month)
SELECT sp.site_id, sp.issue_date, sp.forecast_year, sp.issue_month, v.volume
FROM spine sp JOIN seasonal_volume v ON v.site_id = sp.site_id AND v.year = sp.forecast_year
WHERE sp.forecast_year >= 1951 AND v.volume > 0
