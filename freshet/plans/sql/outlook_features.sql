-- Latest visible outlooks averaged over each site's near divisions and season leads.
WITH req AS (SELECT DISTINCT site_id, issue_date FROM forecast_requests),
cat AS (SELECT s.site_id, s.season_start_month, s.season_end_month, a.cd
        FROM river_sites s JOIN /*@site_division_assignment*/ a USING (site_id)
        WHERE s.longitude >= -130),
sc AS (SELECT site_id, season_start_month, season_end_month, unnest(cd) AS cd FROM cat),
rel AS (SELECT * FROM /*@latest_outlook_release*/),
w AS (SELECT r.site_id, r.issue_date, sc.cd, rel.variable, rel.release_date,
             (greatest(sc.season_start_month - 2, month(r.issue_date)) - rel.mn + 12) % 12 AS lo,
             (sc.season_end_month - rel.mn + 12) % 12 AS hi
      FROM req r JOIN sc USING (site_id) JOIN rel ON rel.issue_date = r.issue_date),
k AS (SELECT w.site_id, w.issue_date, o.* FROM w JOIN outlook_rows o
        ON o.variable = w.variable AND o.release_date = w.release_date AND o.cd = w.cd
      WHERE o.lead BETWEEN w.lo AND w.hi)
SELECT site_id, issue_date,
       avg(pow(f_mean, power)) FILTER (WHERE variable = 'precip') AS precip_score,
       avg(f_sd) FILTER (WHERE variable = 'precip') AS precip_sd,
       avg(f_mean) FILTER (WHERE variable = 'temp') AS temp_mean,
       avg(f_sd) FILTER (WHERE variable = 'temp') AS temp_sd
FROM k GROUP BY site_id, issue_date
