-- Readings of the chosen snow stations in the fifteen days before each request, newest first.
SELECT r.site_id, r.issue_date, n.station_id, n.distance_km AS d, s.variable, s.x,
       row_number() OVER (PARTITION BY r.site_id, r.issue_date, n.station_id, s.variable
                          ORDER BY s.date DESC) AS pos
FROM (SELECT DISTINCT site_id, issue_date FROM forecast_requests) r
JOIN /*@nearest_stations*/ n USING (site_id)
JOIN /*@_snow_days*/ s ON s.station_id = n.station_id
 AND s.date BETWEEN r.issue_date - INTERVAL 15 DAY AND r.issue_date - INTERVAL 1 DAY
