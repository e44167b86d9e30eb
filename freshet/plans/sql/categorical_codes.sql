-- Site and issue-month codes: 1-based position among the training rows' sorted distinct
-- values, 0 for values not seen in training.
WITH r AS (SELECT * FROM /*@training_set_selection*/),
s AS (SELECT site_id, row_number() OVER (ORDER BY site_id) AS code
      FROM (SELECT DISTINCT site_id FROM r)),
m AS (SELECT issue_month, row_number() OVER (ORDER BY issue_month) AS code
      FROM (SELECT DISTINCT issue_month FROM r)),
q AS (SELECT DISTINCT site_id, issue_date FROM forecast_requests)
SELECT q.site_id, q.issue_date, CAST(coalesce(s.code, 0) AS INTEGER) AS site_code,
       CAST(coalesce(m.code, 0) AS INTEGER) AS month_code
FROM q LEFT JOIN s ON s.site_id = q.site_id LEFT JOIN m ON m.issue_month = month(q.issue_date)
