-- Gradient and hessian of the asymmetric squared loss (q = 0.5) per baseline row.
WITH f AS (SELECT * FROM /*@moving_average_forecast*/),
j AS (SELECT f.*, v.volume - f.volume_50 AS r FROM f JOIN seasonal_volume v
        ON v.site_id = f.site_id AND v.year = year(f.issue_date) WHERE v.volume IS NOT NULL)
SELECT site_id, issue_date, -2 * 0.5 * r AS grad, 2 * 0.5 AS hess FROM j
