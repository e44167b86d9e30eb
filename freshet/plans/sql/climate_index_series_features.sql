-- Summaries of each index component's newest 100 visible values per requested issue date.
WITH seen AS (
  SELECT d.issue_date, h.source, h.component, h.value AS v,
         row_number() OVER (PARTITION BY d.issue_date, h.source, h.component ORDER BY h.date DESC) AS pos
  FROM (SELECT DISTINCT issue_date FROM forecast_requests) d
  JOIN /*@index_history_reader*/ h ON h.visible_from <= d.issue_date),
pairs AS (
  SELECT a.*, b.v AS older
  FROM (SELECT * FROM seen WHERE pos <= 100) a
  LEFT JOIN seen b ON b.issue_date = a.issue_date AND b.source = a.source
    AND b.component = a.component AND b.pos = a.pos + 1 AND b.pos <= 100)
SELECT issue_date, source, component,
       max(v) FILTER (WHERE pos <= 5) AS roll_max5, min(v) FILTER (WHERE pos <= 5) AS roll_min5,
       avg(v) FILTER (WHERE pos <= 5) AS roll_mean5,
       stddev_samp(v) FILTER (WHERE pos <= 7) AS roll_std7,
       sum(v * pow(0.75, pos - 1)) / sum(pow(0.75, pos - 1)) AS ewm_mean7,
       CASE WHEN count(older) >= 3
             AND min(v) FILTER (WHERE older IS NOT NULL) < max(v) FILTER (WHERE older IS NOT NULL)
             AND min(older) < max(older)
            THEN corr(v, older) END AS autocorr1
FROM pairs GROUP BY issue_date, source, component
