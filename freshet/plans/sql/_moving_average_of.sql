-- Moving-average baseline for the (site_id, issue_date) rows of a relation named
-- ma_requests defined by the including statement: filled, smoothed monthly series summed
-- over the season, with a normal 80% interval; fallback to the site's seasonal volume
-- mean and std.
WITH req AS (SELECT DISTINCT r.site_id, r.issue_date, s.season_start_month AS ss,
                    s.season_end_month AS se
             FROM ma_requests r JOIN river_sites s USING (site_id)),
pm AS (SELECT site_id, forecast_year, make_date(year, month, 1) AS m, max(volume) AS v
       FROM monthly_flow GROUP BY ALL),
vis AS (SELECT r.site_id, r.issue_date, pm.m, pm.v
        FROM req r JOIN pm ON pm.site_id = r.site_id AND pm.forecast_year = year(r.issue_date)
                          AND pm.m < date_trunc('month', r.issue_date)),
info AS (SELECT site_id, issue_date, min(m) AS first_m, count(v) AS n_obs,
                coalesce(stddev_samp(v), stddev_pop(v)) AS sd
         FROM vis GROUP BY ALL),
sp AS (SELECT r.site_id, r.issue_date, r.ss, r.se,
              CAST(unnest(generate_series(i.first_m, make_date(year(r.issue_date), r.se, 1),
                                          INTERVAL 1 MONTH)) AS DATE) AS m
       FROM req r JOIN info i USING (site_id, issue_date) WHERE i.n_obs > 0),
sv AS (SELECT sp.*, vis.v,
              row_number() OVER (PARTITION BY sp.site_id, sp.issue_date ORDER BY sp.m) AS i
       FROM sp LEFT JOIN vis USING (site_id, issue_date, m)),
ff AS (SELECT *, last_value(v IGNORE NULLS) OVER (PARTITION BY site_id, issue_date ORDER BY m
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
       FROM sv),
ew AS (SELECT a.site_id, a.issue_date, a.m, a.v, a.ss, a.se,
              sum(b.f * pow(1.0 / 3, a.i - b.i)) FILTER (WHERE b.f IS NOT NULL)
                / sum(pow(1.0 / 3, a.i - b.i)) FILTER (WHERE b.f IS NOT NULL) AS e
       FROM ff a JOIN ff b ON a.site_id = b.site_id AND a.issue_date = b.issue_date AND b.i <= a.i
       GROUP BY a.site_id, a.issue_date, a.m, a.v, a.ss, a.se),
est AS (SELECT site_id, issue_date,
               sum(coalesce(v, e)) FILTER (WHERE m BETWEEN make_date(year(issue_date), ss, 1)
                                                    AND make_date(year(issue_date), se, 1)) AS v50
        FROM ew GROUP BY ALL),
fb AS (SELECT site_id, avg(volume) AS mean, stddev_samp(volume) AS std FROM seasonal_volume
       GROUP BY site_id),
o AS (SELECT r.site_id, r.issue_date,
             CASE WHEN coalesce(i.n_obs, 0) > 0 THEN coalesce(est.v50, 0) ELSE fb.mean END AS v50,
             CASE WHEN coalesce(i.n_obs, 0) > 0 THEN (r.se - r.ss + 1) * i.sd * 1.281552
                  ELSE fb.std * 1.281552 END AS w
      FROM req r LEFT JOIN info i USING (site_id, issue_date)
      LEFT JOIN est USING (site_id, issue_date) LEFT JOIN fb USING (site_id))
SELECT site_id, issue_date, v50 - w AS volume_10, v50 AS volume_50, v50 + w AS volume_90 FROM o
