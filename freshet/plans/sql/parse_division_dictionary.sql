-- Typed climate-division dictionary rows with west-negative longitude.
SELECT CAST(trim(substr(line, 1, 4)) AS INTEGER) AS division,
       CAST(trim(substr(line, 5, 7)) AS DOUBLE) AS latitude,
       -CAST(trim(substr(line, 12, 8)) AS DOUBLE) AS longitude,
       TRY_CAST(trim(substr(line, 20, 10)) AS INTEGER) AS area_mi2,
       trim(substr(line, 31, 24)) AS description,
       trim(substr(line, 55, 22)) AS division_name,
       TRY_CAST(trim(substr(line, 77, 6)) AS INTEGER) AS wmo_id
FROM bulletin_lines
WHERE source = 'division_dictionary' AND line_no > 2 AND trim(line) <> ''
