-- Visible daily discharge of the request's water year, summarized per request.
WITH r AS (SELECT DISTINCT site_id, issue_date FROM forecast_requests),
v AS (SELECT r.site_id, r.issue_date, d.obs_date, d.discharge_cfs_mean AS q
      FROM r JOIN daily_discharge d ON d.site_id = r.site_id
      WHERE d.obs_date >= make_date(year(r.issue_date) - 1, 10, 1)
        AND d.obs_date < r.issue_date),
a AS (SELECT site_id, issue_date, count(*) AS n_days, count(q) AS n_valid,
             max(obs_date) FILTER (WHERE q IS NOT NULL) AS last_date,
             arg_max(q, obs_date) FILTER (WHERE q IS NOT NULL) AS last_value,
             avg(q) FILTER (WHERE obs_date >= r_issue_minus_7) AS mean_7d
      FROM (SELECT *, issue_date - INTERVAL 7 DAY AS r_issue_minus_7 FROM v)
      GROUP BY site_id, issue_date)
SELECT r.site_id, r.issue_date, coalesce(a.n_days, 0) AS n_days, coalesce(a.n_valid, 0) AS n_valid,
       a.last_date, a.last_value, a.mean_7d
FROM r LEFT JOIN a USING (site_id, issue_date)
