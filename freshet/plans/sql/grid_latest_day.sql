-- Latest grid day per product in [Oct 1 of year-1, issue date), with its usable cells.
WITH g AS (SELECT product, CAST(DATE '1900-01-01' + CAST(time_days AS INTEGER) AS DATE) AS day, value
           FROM grid_values),
days AS (SELECT DISTINCT product, day FROM g),
d AS (SELECT DISTINCT issue_date FROM forecast_requests),
m AS (SELECT d.issue_date, days.product, max(days.day) AS grid_day
      FROM d JOIN days ON days.day < d.issue_date
                      AND days.day >= make_date(year(d.issue_date) - 1, 10, 1)
      GROUP BY ALL),
n AS (SELECT product, day, count(*) AS n FROM g WHERE value IS NOT NULL AND value <> -999
      GROUP BY ALL)
SELECT m.issue_date, m.product, m.grid_day, coalesce(n.n, 0) AS n_cells
FROM m LEFT JOIN n ON n.product = m.product AND n.day = m.grid_day
