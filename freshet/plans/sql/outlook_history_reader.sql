-- Every outlook row visible on each requested issue date since its water year began.
SELECT d.issue_date, o.variable, o.release_date, o.year, o.mn, o.lead, o.cd, o.f_mean, o.c_mean,
       o.f_sd, o.c_sd, o.power
FROM (SELECT DISTINCT issue_date FROM forecast_requests) d
JOIN outlook_rows o ON o.release_date < d.issue_date
 AND (o.year = year(d.issue_date) OR (o.year = year(d.issue_date) - 1 AND o.mn >= 10))
