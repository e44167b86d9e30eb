-- Per training row: recent-year weight (n_all / n_recent from 2000 on) times the site's
-- median volume min-max scaled to 1..5 over sites.
WITH r AS (SELECT * FROM /*@training_set_selection*/),
ny AS (SELECT count(DISTINCT forecast_year) AS n_all,
              count(DISTINCT forecast_year) FILTER (WHERE forecast_year >= 2000) AS n_recent
       FROM r),
med AS (SELECT site_id, median(volume) AS med FROM r GROUP BY site_id),
mm AS (SELECT min(med) AS lo, max(med) AS hi FROM med),
w AS (
  SELECT r.site_id, r.issue_date,
         CASE WHEN r.forecast_year >= 2000 THEN CAST(ny.n_all AS DOUBLE) / ny.n_recent
              ELSE 1.0 END AS year_weight,
         CASE WHEN mm.hi > mm.lo THEN 1.0 + 4.0 * (m.med - mm.lo) / (mm.hi - mm.lo)
              ELSE 1.0 END AS site_weight
  FROM r JOIN med m USING (site_id) CROSS JOIN ny CROSS JOIN mm)
SELECT site_id, issue_date, year_weight, site_weight, year_weight * site_weight AS weight FROM w
