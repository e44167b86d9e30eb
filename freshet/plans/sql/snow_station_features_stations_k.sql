-- Snow means where the ten nearest are counted over pairs of station and variable.
WITH m AS (
  SELECT r.site_id, r.issue_date, h.station_id, h.distance_km AS d, s.variable, avg(s.x) AS m
  FROM (SELECT DISTINCT site_id, issue_date FROM forecast_requests) r
  JOIN /*@_higher_snow_stations*/ h USING (site_id)
  JOIN /*@_snow_days*/ s ON s.station_id = h.station_id
   AND s.date BETWEEN r.issue_date - INTERVAL 15 DAY AND r.issue_date - INTERVAL 1 DAY
  WHERE s.x IS NOT NULL GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY site_id, issue_date ORDER BY d, station_id, variable) AS rn FROM m),
u AS (SELECT *, CASE WHEN min(d) OVER (PARTITION BY site_id, issue_date, variable) > 0 THEN 1 / d
                     WHEN d = 0 THEN 1 ELSE 0 END AS w FROM k WHERE rn <= 10)
SELECT r.site_id, r.issue_date,
       sum(m * w) FILTER (WHERE variable = 'wteq') / sum(w) FILTER (WHERE variable = 'wteq') AS wteq_mean,
       sum(m * w) FILTER (WHERE variable = 'snwd') / sum(w) FILTER (WHERE variable = 'snwd') AS snwd_mean,
       sum(m * w) FILTER (WHERE variable = 'prec') / sum(w) FILTER (WHERE variable = 'prec') AS prec_mean,
       sum(m * w) FILTER (WHERE variable = 'tmax') / sum(w) FILTER (WHERE variable = 'tmax') AS tmax_mean,
       sum(m * w) FILTER (WHERE variable = 'tmin') / sum(w) FILTER (WHERE variable = 'tmin') AS tmin_mean,
       sum(m * w) FILTER (WHERE variable = 'tavg') / sum(w) FILTER (WHERE variable = 'tavg') AS tavg_mean,
       count(DISTINCT u.station_id) AS n_stations
FROM (SELECT DISTINCT site_id, issue_date FROM forecast_requests) r LEFT JOIN u USING (site_id, issue_date)
GROUP BY r.site_id, r.issue_date
