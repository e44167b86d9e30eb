-- Moving-average baseline for every distinct request.
WITH ma_requests AS (SELECT site_id, issue_date FROM forecast_requests)
SELECT * FROM /*@_moving_average_of*/
