-- Ten nearest SNTL stations not lower than the site, closer than 200 km.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY distance_km, station_id) AS rank
           FROM /*@_higher_snow_stations*/)
SELECT site_id, station_id, distance_km, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 10
