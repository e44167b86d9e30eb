-- The 0.5 level of the interpolated 7-level array is the baseline median.
SELECT site_id, issue_date, volume_50 + (volume_90 - volume_50) * (0.5 - 0.5) / 0.4 AS point
FROM /*@moving_average_forecast*/
