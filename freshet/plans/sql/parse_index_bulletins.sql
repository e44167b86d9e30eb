-- Long table of present climate-index values parsed from the six bulletins.
WITH soi_mark AS (
  SELECT min(line_no) AS m FROM bulletin_lines
  WHERE source = 'soi' AND trim(line) = 'STANDARDIZED DATA'),
mon AS (
  SELECT source, line_no, line,
         CASE source WHEN 'pdo' THEN 5 ELSE 4 END AS yw,
         CASE source WHEN 'pna' THEN 7 ELSE 6 END AS fw
  FROM bulletin_lines
  WHERE source IN ('pdo', 'pna', 'soi') AND regexp_matches(line, '^\s*\d{4}')
    AND (source <> 'soi' OR line_no > (SELECT m FROM soi_mark) + 1)),
monthly AS (
  SELECT source, source AS component,
         make_date(CAST(trim(substr(line, 1, yw)) AS INTEGER), mm.m, 1) AS date,
         TRY_CAST(trim(substr(line, yw + (mm.m - 1) * fw + 1, fw)) AS DOUBLE) AS value
  FROM mon CROSS JOIN (SELECT unnest(range(1, 13)) AS m) mm),
mjo_h AS (SELECT string_split_regex(trim(line), '\s+') AS names
          FROM bulletin_lines WHERE source = 'mjo' AND line_no = 1),
mjo_d AS (SELECT string_split_regex(trim(line), '\s+') AS t
          FROM bulletin_lines
          WHERE source = 'mjo' AND line_no > 2 AND regexp_matches(line, '^\s*\d{8}')),
mjo AS (
  SELECT 'mjo' AS source, names[i] AS component,
         CAST(strptime(t[1], '%Y%m%d') AS DATE) AS date,
         CASE WHEN t[i] = '*****' THEN NULL ELSE TRY_CAST(t[i] AS DOUBLE) END AS value
  FROM mjo_d CROSS JOIN mjo_h CROSS JOIN (SELECT unnest(range(2, 12)) AS i) ii
  WHERE i <= len(names) AND i <= len(t)),
nino_h AS (SELECT string_split_regex(trim(line), '\s+') AS names
           FROM bulletin_lines WHERE source = 'nino_regions' AND line_no = 1),
nino_d AS (SELECT string_split_regex(trim(line), '\s+') AS t
           FROM bulletin_lines
           WHERE source = 'nino_regions' AND line_no > 1 AND regexp_matches(line, '^\s*\d{4}')),
nino AS (
  SELECT 'nino_regions' AS source,
         CASE WHEN names[i] = 'ANOM' THEN names[i - 1] || '_ANOM' ELSE names[i] END AS component,
         make_date(CAST(t[1] AS INTEGER), CAST(t[2] AS INTEGER), 1) AS date,
         TRY_CAST(t[i] AS DOUBLE) AS value
  FROM nino_d CROSS JOIN nino_h CROSS JOIN (SELECT unnest(range(3, 11)) AS i) ii
  WHERE i <= len(names) AND i <= len(t)),
oni_d AS (SELECT string_split_regex(trim(line), '\s+') AS t
          FROM bulletin_lines
          WHERE source = 'oni' AND line_no > 1 AND regexp_matches(line, '^\s*[A-Z]{3}\s+\d{4}')),
oni AS (
  SELECT 'oni' AS source, c.component,
         make_date(CAST(t[2] AS INTEGER),
                   list_position(['DJF', 'JFM', 'FMA', 'MAM', 'AMJ', 'MJJ', 'JJA', 'JAS', 'ASO',
                                  'SON', 'OND', 'NDJ'], t[1]), 1) AS date,
         TRY_CAST(t[c.pos] AS DOUBLE) AS value
  FROM oni_d CROSS JOIN (VALUES ('TOTAL', 3), ('ANOM', 4)) c(component, pos)),
allv AS (
  SELECT * FROM monthly
  WHERE NOT (source = 'pdo' AND abs(value - 99.99) < 1e-9)
    AND NOT (source = 'soi' AND abs(value + 999.9) < 1e-9)
  UNION ALL SELECT * FROM mjo
  UNION ALL SELECT * FROM nino
  UNION ALL SELECT * FROM oni)
SELECT source, component, date, value FROM allv
WHERE value IS NOT NULL AND date IS NOT NULL
