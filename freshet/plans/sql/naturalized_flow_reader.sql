-- Distinct flow rows of each request's site and forecast year before the issue month.
WITH r AS (SELECT DISTINCT site_id, issue_date FROM forecast_requests),
f AS (SELECT DISTINCT site_id, forecast_year, year, month, volume FROM monthly_flow)
SELECT r.site_id, r.issue_date, f.forecast_year, f.year, f.month, f.volume
FROM r JOIN f ON f.site_id = r.site_id AND f.forecast_year = year(r.issue_date)
WHERE make_date(f.year, f.month, 1) < date_trunc('month', r.issue_date)
