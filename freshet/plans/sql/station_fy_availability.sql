-- Station x water-year units (2012..2023) whose active period overlaps the year window.
SELECT station_id, CAST(fy AS INTEGER) AS fy, make_date(fy - 1, 10, 1) AS fy_start,
       make_date(fy, 7, 21) AS fy_end
FROM station_meta CROSS JOIN (SELECT unnest(range(2012, 2024)) AS fy) y
WHERE begin_date <= make_date(fy, 7, 21) AND end_date > make_date(fy - 1, 10, 1)
