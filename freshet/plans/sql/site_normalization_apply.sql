-- Clipped z-scores with the site's own statistics; the target divided by the site mean;
-- null where a statistic is missing; nulls and NaN pass through.
WITH l AS (SELECT * FROM /*@_normalization_long*/),
st AS (SELECT * FROM /*@site_normalization_fit*/),
z AS (SELECT l.site_id, l.issue_date, l.feature, l.value, s.mean AS s_mean,
             (l.value - s.mean) / (s.std + 1e-8) AS z
      FROM l LEFT JOIN st s ON s.feature = l.feature AND s.site_id = l.site_id)
SELECT site_id, issue_date, feature,
       CASE WHEN feature = '__target__'
            THEN CASE WHEN s_mean IS NULL OR s_mean = 0 THEN NULL ELSE value / s_mean END
            WHEN z IS NULL OR isnan(z) THEN z
            WHEN z > 5 THEN 5.0 WHEN z < -5 THEN -5.0 ELSE z END AS value
FROM z
