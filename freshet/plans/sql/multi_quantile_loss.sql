-- Mean 7-level quantile loss of the linearly interpolated baseline quantiles.
WITH f AS (SELECT * FROM /*@moving_average_forecast*/),
j AS (SELECT f.*, v.volume AS a FROM f JOIN seasonal_volume v
        ON v.site_id = f.site_id AND v.year = year(f.issue_date) WHERE v.volume IS NOT NULL),
p AS (SELECT j.site_id, j.issue_date, j.a, q.q,
             CASE WHEN q.q <= 0.5 THEN volume_10 + (volume_50 - volume_10) * (q.q - 0.1) / 0.4
                  ELSE volume_50 + (volume_90 - volume_50) * (q.q - 0.5) / 0.4 END AS pred
      FROM j CROSS JOIN (SELECT unnest([0.02, 0.1, 0.25, 0.5, 0.75, 0.9, 0.98]) AS q) q)
SELECT site_id, issue_date, avg(2 * greatest((q - 1) * (a - pred), q * (a - pred))) AS loss
FROM p GROUP BY site_id, issue_date
