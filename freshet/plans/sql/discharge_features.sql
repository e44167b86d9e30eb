-- Newest discharge, recent means and anomaly before each request at gauged sites.
WITH q AS (SELECT site_id, obs_date, discharge_cfs_mean AS q FROM daily_discharge
           WHERE discharge_cfs_mean IS NOT NULL AND NOT isnan(discharge_cfs_mean)),
r AS (SELECT DISTINCT site_id, issue_date FROM forecast_requests
      WHERE site_id IN (SELECT site_id FROM daily_discharge)),
v AS (SELECT r.*, q.obs_date, q.q FROM r JOIN q USING (site_id)
      WHERE q.obs_date >= make_date(year(r.issue_date) - 1, 10, 1) AND q.obs_date < r.issue_date),
s AS (SELECT site_id, issue_date, max(obs_date) AS day, arg_max(q, obs_date) AS last_value,
             avg(q) FILTER (WHERE obs_date >= issue_date - INTERVAL 7 DAY) AS mean_7d,
             avg(q) FILTER (WHERE obs_date >= issue_date - INTERVAL 30 DAY) AS mean_30d
      FROM v GROUP BY site_id, issue_date)
SELECT r.site_id, r.issue_date, s.last_value, s.mean_7d, s.mean_30d,
       s.last_value - (SELECT avg(q.q) FROM q WHERE q.site_id = s.site_id AND month(q.obs_date) = month(s.day)
                        AND day(q.obs_date) = day(s.day) AND year(q.obs_date) < year(s.day)) AS anomaly
FROM r LEFT JOIN s USING (site_id, issue_date)
