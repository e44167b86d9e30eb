-- Baseline over the spine rows of the odd test years 2005..2023, scored per issue month:
-- mean of 2 x mean pinball loss over levels 0.1 / 0.5 / 0.9, row count, interval coverage.
WITH ma_requests AS (SELECT site_id, issue_date FROM /*@issue_date_spine*/
                     WHERE forecast_year IN (2005, 2007, 2009, 2011, 2013, 2015, 2017, 2019,
                                             2021, 2023)),
f AS (SELECT * FROM /*@_moving_average_of*/),
j AS (SELECT f.*, v.volume AS a FROM f JOIN seasonal_volume v
        ON v.site_id = f.site_id AND v.year = year(f.issue_date) WHERE v.volume IS NOT NULL),
l AS (SELECT month(issue_date) AS issue_month,
             2 * ((CASE WHEN a - volume_10 >= 0 THEN 0.1 * (a - volume_10) ELSE -0.9 * (a - volume_10) END)
                + (CASE WHEN a - volume_50 >= 0 THEN 0.5 * (a - volume_50) ELSE -0.5 * (a - volume_50) END)
                + (CASE WHEN a - volume_90 >= 0 THEN 0.9 * (a - volume_90) ELSE -0.1 * (a - volume_90) END)) / 3
               AS mean_loss,
             CASE WHEN volume_10 <= a AND a <= volume_90 THEN 1.0 ELSE 0.0 END AS covered
      FROM j)
SELECT CAST(issue_month AS INTEGER) AS issue_month, avg(mean_loss) AS score, count(*) AS n,
       avg(covered) AS coverage
FROM l GROUP BY issue_month
