-- Inverse-distance weighted 15-day snow means of the ten nearest higher SNTL stations.
WITH req AS (SELECT DISTINCT site_id, issue_date FROM forecast_requests),
near AS (SELECT * FROM /*@nearest_stations*/),
snow AS (
  SELECT DISTINCT ON (station_id, date) * FROM (
    SELECT replace(regexp_extract(station_file, '([^/]+?)(\.csv)?$', 1), '_', ':') AS station_id,
           date, wteq_daily, snwd_daily, prec_daily, tmax_daily, tmin_daily, tavg_daily
    FROM snow_daily)),
rs AS (SELECT r.site_id, r.issue_date, n.station_id, n.distance_km AS d
       FROM req r JOIN near n USING (site_id)),
win AS (
  SELECT x.station_id, x.issue_date, count(*) AS n_rows,
         avg(wteq_daily) AS wteq, avg(snwd_daily) AS snwd, avg(prec_daily) AS prec,
         avg(tmax_daily) AS tmax, avg(tmin_daily) AS tmin, avg(tavg_daily) AS tavg
  FROM (SELECT DISTINCT station_id, issue_date FROM rs) x
  JOIN snow s ON s.station_id = x.station_id
   AND s.date BETWEEN x.issue_date - INTERVAL 15 DAY AND x.issue_date - INTERVAL 1 DAY
  GROUP BY x.station_id, x.issue_date),
j AS (SELECT rs.*, win.* EXCLUDE (station_id, issue_date)
      FROM rs JOIN win USING (station_id, issue_date)),
f AS (
  SELECT site_id, issue_date,
    coalesce(avg(wteq) FILTER (WHERE d = 0), sum(wteq / d) FILTER (WHERE d > 0) / sum(1 / d) FILTER (WHERE d > 0 AND wteq IS NOT NULL)) AS wteq_mean,
    coalesce(avg(snwd) FILTER (WHERE d = 0), sum(snwd / d) FILTER (WHERE d > 0) / sum(1 / d) FILTER (WHERE d > 0 AND snwd IS NOT NULL)) AS snwd_mean,
    coalesce(avg(prec) FILTER (WHERE d = 0), sum(prec / d) FILTER (WHERE d > 0) / sum(1 / d) FILTER (WHERE d > 0 AND prec IS NOT NULL)) AS prec_mean,
    coalesce(avg(tmax) FILTER (WHERE d = 0), sum(tmax / d) FILTER (WHERE d > 0) / sum(1 / d) FILTER (WHERE d > 0 AND tmax IS NOT NULL)) AS tmax_mean,
    coalesce(avg(tmin) FILTER (WHERE d = 0), sum(tmin / d) FILTER (WHERE d > 0) / sum(1 / d) FILTER (WHERE d > 0 AND tmin IS NOT NULL)) AS tmin_mean,
    coalesce(avg(tavg) FILTER (WHERE d = 0), sum(tavg / d) FILTER (WHERE d > 0) / sum(1 / d) FILTER (WHERE d > 0 AND tavg IS NOT NULL)) AS tavg_mean,
    count(DISTINCT station_id) FILTER (WHERE n_rows > 0) AS n_stations
  FROM j GROUP BY site_id, issue_date)
SELECT r.site_id, r.issue_date, f.wteq_mean, f.snwd_mean, f.prec_mean, f.tmax_mean, f.tmin_mean,
       f.tavg_mean, coalesce(f.n_stations, 0) AS n_stations
FROM req r LEFT JOIN f USING (site_id, issue_date)
