-- Training rows that are requests, with the target and the eight volume-history columns
-- as (site_id, issue_date, feature, value) rows, nulls kept.
WITH r AS (SELECT t.site_id, t.issue_date, t.volume, h.volume_last, h.roll_max5, h.roll_min5,
                  h.roll_mean5, h.roll_std7, h.ewm_mean7, h.autocorr1, h.count7
           FROM /*@training_set_selection*/ t
           JOIN /*@volume_history_features*/ h USING (site_id, issue_date))
SELECT site_id, issue_date, '__target__' AS feature, CAST(volume AS DOUBLE) AS value FROM r
UNION ALL SELECT site_id, issue_date, 'volume_last', CAST(volume_last AS DOUBLE) FROM r
UNION ALL SELECT site_id, issue_date, 'roll_max5', CAST(roll_max5 AS DOUBLE) FROM r
UNION ALL SELECT site_id, issue_date, 'roll_min5', CAST(roll_min5 AS DOUBLE) FROM r
UNION ALL SELECT site_id, issue_date, 'roll_mean5', CAST(roll_mean5 AS DOUBLE) FROM r
UNION ALL SELECT site_id, issue_date, 'roll_std7', CAST(roll_std7 AS DOUBLE) FROM r
UNION ALL SELECT site_id, issue_date, 'ewm_mean7', CAST(ewm_mean7 AS DOUBLE) FROM r
UNION ALL SELECT site_id, issue_date, 'autocorr1', CAST(autocorr1 AS DOUBLE) FROM r
UNION ALL SELECT site_id, issue_date, 'count7', CAST(count7 AS DOUBLE) FROM r
