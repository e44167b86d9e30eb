-- Coverage and width of the 0.1 to 0.9 interval per submission and issue month.
SELECT f.submission, CAST(month(f.issue_date) AS INTEGER) AS issue_month, count(*) AS n,
       avg(CASE WHEN f.volume_10 <= v.volume AND v.volume <= f.volume_90 THEN 1.0 ELSE 0.0 END) AS coverage,
       avg(f.volume_90 - f.volume_10) AS mean_width
FROM (SELECT DISTINCT * FROM submitted_forecasts WHERE isfinite(volume_10) AND isfinite(volume_90)) f
JOIN seasonal_volume v ON v.site_id = f.site_id AND v.year = year(f.issue_date) AND v.volume IS NOT NULL
GROUP BY ALL
