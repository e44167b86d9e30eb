-- Newest visible value of every index component per requested issue date.
WITH v AS (SELECT * FROM /*@parse_index_bulletins*/),
av AS (
  SELECT *, CASE WHEN source IN ('pdo', 'pna', 'soi', 'nino_regions') THEN date + INTERVAL 1 MONTH
                 WHEN source = 'mjo' THEN date + INTERVAL 1 DAY
                 ELSE date + INTERVAL 2 MONTH END AS avail
  FROM v),
d AS (SELECT DISTINCT issue_date FROM forecast_requests)
SELECT d.issue_date, av.source, av.component, max(av.date) AS value_date,
       arg_max(av.value, av.date) AS value
FROM d JOIN av ON av.avail <= d.issue_date
GROUP BY d.issue_date, av.source, av.component
