-- Pinball loss (2 x mean over levels 0.1, 0.5, 0.9) of the baseline per site and year.
WITH f AS (SELECT * FROM /*@moving_average_forecast*/),
j AS (SELECT f.*, v.volume AS a FROM f JOIN seasonal_volume v
        ON v.site_id = f.site_id AND v.year = year(f.issue_date) WHERE v.volume IS NOT NULL),
l AS (SELECT site_id, year(issue_date) AS year,
             2 * ((CASE WHEN a - volume_10 >= 0 THEN 0.1 * (a - volume_10) ELSE -0.9 * (a - volume_10) END)
                + (CASE WHEN a - volume_50 >= 0 THEN 0.5 * (a - volume_50) ELSE -0.5 * (a - volume_50) END)
                + (CASE WHEN a - volume_90 >= 0 THEN 0.9 * (a - volume_90) ELSE -0.1 * (a - volume_90) END)) / 3
               AS mean_loss
      FROM j)
SELECT site_id, CAST(year AS INTEGER) AS year, avg(mean_loss) AS score, count(*) AS n FROM l GROUP BY ALL
