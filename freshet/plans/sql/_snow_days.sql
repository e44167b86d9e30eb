-- One reading row per snow station and day, as one row per variable.
SELECT station_id, date, c.variable, c.x
FROM (SELECT DISTINCT ON (station_id, date) *
      FROM (SELECT replace(regexp_extract(station_file, '([^/]+?)(\.csv)?$', 1), '_', ':') AS station_id, *
            FROM snow_daily)) s,
     LATERAL (VALUES ('wteq', wteq_daily), ('snwd', snwd_daily), ('prec', prec_daily),
                     ('tmax', tmax_daily), ('tmin', tmin_daily), ('tavg', tavg_daily)) c(variable, x)
