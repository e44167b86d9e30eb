-- Weighted asymmetric squared error (q = 0.5, weight 1) of the baseline median per month.
WITH f AS (SELECT * FROM /*@moving_average_forecast*/),
j AS (SELECT f.*, v.volume - f.volume_50 AS r FROM f JOIN seasonal_volume v
        ON v.site_id = f.site_id AND v.year = year(f.issue_date) WHERE v.volume IS NOT NULL)
SELECT CAST(month(issue_date) AS INTEGER) AS issue_month,
       sqrt(sum(CASE WHEN r >= 0 THEN 0.5 * r * r ELSE 0.5 * r * r END) / (count(*) + 1e-38)) AS value
FROM j GROUP BY 1
