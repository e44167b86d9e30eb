-- Course of snow, precipitation and temperature at the nearest snow stations, weighted per site.
WITH w AS MATERIALIZED (SELECT * FROM /*@_snow_window*/),
pairs AS (SELECT a.*, CASE WHEN a.x IS NOT NULL THEN b.x END AS older,
                 CASE WHEN b.x IS NOT NULL THEN a.x END AS newer
          FROM w a LEFT JOIN w b ON b.site_id = a.site_id AND b.issue_date = a.issue_date
           AND b.station_id = a.station_id AND b.variable = a.variable AND b.pos = a.pos + 1),
st AS (SELECT site_id, issue_date, station_id, variable, max(d) AS d,
              max(x) FILTER (WHERE pos = 1) AS last, max(x) AS hi, min(x) AS lo, avg(x) AS mean,
              stddev_samp(x) AS std,
              sum(x * pow(0.875, pos - 1)) / sum(pow(0.875, pos - 1)) FILTER (WHERE x IS NOT NULL) AS ewm,
              CASE WHEN count(older) >= 3 AND min(older) < max(older) AND min(newer) < max(newer)
                   THEN corr(newer, older) END AS autocorr
       FROM pairs GROUP BY site_id, issue_date, station_id, variable),
long AS (SELECT site_id, issue_date, d, variable || '_' || f.name AS feature, f.v
         FROM st, LATERAL (VALUES ('last', last), ('roll_max', hi), ('roll_min', lo), ('roll_mean', mean),
                                  ('roll_std', std), ('ewm_mean', ewm), ('autocorr', autocorr)) f(name, v)
         WHERE f.v IS NOT NULL),
site AS (SELECT site_id, issue_date, feature,
                coalesce(avg(v) FILTER (WHERE d = 0),
                         sum(v / d) FILTER (WHERE d > 0) / sum(1 / d) FILTER (WHERE d > 0)) AS v
         FROM long GROUP BY site_id, issue_date, feature)
SELECT r.site_id, r.issue_date,
       max(v) FILTER (WHERE feature = 'wteq_last') AS wteq_last,
       max(v) FILTER (WHERE feature = 'snwd_last') AS snwd_last,
       max(v) FILTER (WHERE feature = 'prec_last') AS prec_last,
       max(v) FILTER (WHERE feature = 'tmax_last') AS tmax_last,
       max(v) FILTER (WHERE feature = 'tmin_last') AS tmin_last,
       max(v) FILTER (WHERE feature = 'tavg_last') AS tavg_last,
       max(v) FILTER (WHERE feature = 'wteq_roll_max') AS wteq_roll_max,
       max(v) FILTER (WHERE feature = 'wteq_roll_mean') AS wteq_roll_mean,
       max(v) FILTER (WHERE feature = 'wteq_roll_std') AS wteq_roll_std,
       max(v) FILTER (WHERE feature = 'wteq_autocorr') AS wteq_autocorr,
       max(v) FILTER (WHERE feature = 'prec_roll_max') AS prec_roll_max,
       max(v) FILTER (WHERE feature = 'prec_roll_mean') AS prec_roll_mean,
       max(v) FILTER (WHERE feature = 'prec_roll_std') AS prec_roll_std,
       max(v) FILTER (WHERE feature = 'prec_autocorr') AS prec_autocorr,
       max(v) FILTER (WHERE feature = 'tavg_roll_max') AS tavg_roll_max,
       max(v) FILTER (WHERE feature = 'tavg_roll_min') AS tavg_roll_min,
       max(v) FILTER (WHERE feature = 'tavg_ewm_mean') AS tavg_ewm_mean
FROM (SELECT DISTINCT site_id, issue_date FROM forecast_requests) r
LEFT JOIN site USING (site_id, issue_date)
GROUP BY r.site_id, r.issue_date
