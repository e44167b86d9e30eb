-- Gap-free month series per site with the max volume per month and a forward fill.
WITH pm AS (SELECT site_id, make_date(year, month, 1) AS month_start, max(volume) AS volume
            FROM monthly_flow GROUP BY site_id, make_date(year, month, 1)),
b AS (SELECT site_id, min(month_start) AS lo, max(month_start) AS hi FROM pm GROUP BY site_id),
sp AS (SELECT site_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month_start
       FROM b)
SELECT sp.site_id, sp.month_start, pm.volume,
       last_value(pm.volume IGNORE NULLS) OVER (PARTITION BY sp.site_id ORDER BY sp.month_start
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled
FROM sp LEFT JOIN pm USING (site_id, month_start)
