-- Year-in-cycle and Fourier terms for 2, 3 and 4 year cycles per requested issue date.
WITH d AS (SELECT DISTINCT issue_date FROM forecast_requests),
c AS (SELECT issue_date,
             CAST(((year(issue_date) - 1800) % 2 + 2) % 2 AS INTEGER) AS yr_in_2,
             CAST(((year(issue_date) - 1800) % 3 + 3) % 3 AS INTEGER) AS yr_in_3,
             CAST(((year(issue_date) - 1800) % 4 + 4) % 4 AS INTEGER) AS yr_in_4
      FROM d)
SELECT issue_date, yr_in_2, yr_in_3, yr_in_4,
       sin(2 * pi() * yr_in_2 / 2) AS sin_2, cos(2 * pi() * yr_in_2 / 2) AS cos_2,
       sin(2 * pi() * yr_in_3 / 3) AS sin_3, cos(2 * pi() * yr_in_3 / 3) AS cos_3,
       sin(2 * pi() * yr_in_4 / 4) AS sin_4, cos(2 * pi() * yr_in_4 / 4) AS cos_4
FROM c
