-- Domain sites x issue days (1, 8, 15, 22 of months 1..7) of every forecast year with flow.
SELECT s.site_id,
       make_date(y.forecast_year, m.m, d.d) AS issue_date,
       CAST(y.forecast_year AS INTEGER) AS forecast_year,
       CAST(m.m AS INTEGER) AS issue_month
FROM river_sites s
CROSS JOIN (SELECT DISTINCT forecast_year FROM monthly_flow) y
CROSS JOIN (SELECT unnest(range(1, 8)) AS m) m
CROSS JOIN (SELECT unnest([1, 8, 15, 22]) AS d) d
WHERE s.longitude >= -130 AND m.m <= s.season_end_month
