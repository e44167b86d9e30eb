-- Newest outlook release per variable strictly before each requested issue date.
WITH rel AS (SELECT variable, release_date, max(year) AS year, max(mn) AS mn, count(*) AS n_rows
             FROM outlook_rows GROUP BY variable, release_date),
d AS (SELECT DISTINCT issue_date FROM forecast_requests),
m AS (SELECT d.issue_date, rel.variable, max(rel.release_date) AS release_date
      FROM d JOIN rel ON rel.release_date < d.issue_date GROUP BY ALL)
SELECT m.issue_date, m.variable, m.release_date, CAST(rel.year AS INTEGER) AS year,
       CAST(rel.mn AS INTEGER) AS mn, rel.n_rows
FROM m JOIN rel USING (variable, release_date)
