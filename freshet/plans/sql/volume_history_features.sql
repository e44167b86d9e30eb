-- Newest-100 visible volumes per request, summarized at the newest row.
WITH r AS (SELECT DISTINCT site_id, issue_date FROM forecast_requests),
f AS (SELECT DISTINCT site_id, forecast_year, year, month, volume FROM monthly_flow),
h AS (
  SELECT r.site_id, r.issue_date, f.volume AS v,
         row_number() OVER (PARTITION BY r.site_id, r.issue_date
                            ORDER BY f.year DESC, f.month DESC, f.volume DESC NULLS LAST) AS pos
  FROM r JOIN f ON f.site_id = r.site_id AND f.forecast_year = year(r.issue_date)
  WHERE NOT (f.year = year(r.issue_date) AND f.month >= month(r.issue_date))),
k AS (SELECT * FROM h WHERE pos <= 100),
p AS (SELECT a.site_id, a.issue_date, a.v AS x, b.v AS y
      FROM k a JOIN k b ON a.site_id = b.site_id AND a.issue_date = b.issue_date
                       AND b.pos = a.pos + 1
      WHERE a.v IS NOT NULL AND b.v IS NOT NULL),
ac AS (SELECT site_id, issue_date, count(*) AS np,
              CASE WHEN stddev_pop(x) * stddev_pop(y) > 0
                   THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS c
       FROM p GROUP BY site_id, issue_date),
agg AS (
  SELECT site_id, issue_date,
         max(v) FILTER (WHERE pos = 1) AS volume_last,
         max(v) FILTER (WHERE pos <= 5) AS roll_max5,
         min(v) FILTER (WHERE pos <= 5) AS roll_min5,
         avg(v) FILTER (WHERE pos <= 5) AS roll_mean5,
         stddev_samp(v) FILTER (WHERE pos <= 7) AS roll_std7,
         sum(power(0.75, pos - 1) * v) / sum(power(0.75, pos - 1)) FILTER (WHERE v IS NOT NULL)
           AS ewm_mean7,
         count(v) FILTER (WHERE pos <= 7) AS count7
  FROM k GROUP BY site_id, issue_date)
SELECT r.site_id, r.issue_date, a.volume_last, a.roll_max5, a.roll_min5, a.roll_mean5,
       a.roll_std7, a.ewm_mean7, CASE WHEN ac.np >= 3 THEN ac.c END AS autocorr1,
       coalesce(a.count7, 0) AS count7
FROM r LEFT JOIN agg a USING (site_id, issue_date)
LEFT JOIN ac USING (site_id, issue_date)
