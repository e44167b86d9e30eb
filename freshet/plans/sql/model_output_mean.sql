-- Weighted mean of the baseline (weight 5) and the baseline x 1.1 (weight 1).
WITH f AS (SELECT * FROM /*@moving_average_forecast*/),
m AS (SELECT site_id, issue_date, 5.0 AS w, volume_10, volume_50, volume_90 FROM f
      UNION ALL
      SELECT site_id, issue_date, 1.0, volume_10 * 1.1, volume_50 * 1.1, volume_90 * 1.1 FROM f)
SELECT site_id, issue_date,
       sum(w * volume_10) / sum(w) FILTER (WHERE volume_10 IS NOT NULL) AS volume_10,
       sum(w * volume_50) / sum(w) FILTER (WHERE volume_50 IS NOT NULL) AS volume_50,
       sum(w * volume_90) / sum(w) FILTER (WHERE volume_90 IS NOT NULL) AS volume_90
FROM m GROUP BY site_id, issue_date
