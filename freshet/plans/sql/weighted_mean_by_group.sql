-- Elevation-weighted snow means per state over rows where the value exists.
WITH snow AS (
  SELECT DISTINCT ON (station_id, date) * FROM (
    SELECT replace(regexp_extract(station_file, '([^/]+?)(\.csv)?$', 1), '_', ':') AS station_id,
           date, wteq_daily, snwd_daily, tavg_daily
    FROM snow_daily)),
j AS (SELECT s.*, m.state, TRY_CAST(trim(replace(m.elevation_ft, ',', '')) AS DOUBLE) AS w
      FROM snow s JOIN station_meta m USING (station_id))
SELECT state,
       sum(w * wteq_daily) / sum(w) FILTER (WHERE wteq_daily IS NOT NULL) AS wteq_wmean,
       sum(w * snwd_daily) / sum(w) FILTER (WHERE snwd_daily IS NOT NULL) AS snwd_wmean,
       sum(w * tavg_daily) / sum(w) FILTER (WHERE tavg_daily IS NOT NULL) AS tavg_wmean
FROM j WHERE w > 0 GROUP BY state
