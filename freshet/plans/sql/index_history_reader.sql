-- Every index value with the first issue date that may use it.
SELECT source, component, date, value,
       CAST(CASE WHEN source = 'mjo' THEN date + INTERVAL 1 DAY
                 WHEN source = 'oni' THEN date_trunc('month', date) + INTERVAL 2 MONTH
                 ELSE date_trunc('month', date) + INTERVAL 1 MONTH END AS DATE) AS visible_from
FROM /*@parse_index_bulletins*/
