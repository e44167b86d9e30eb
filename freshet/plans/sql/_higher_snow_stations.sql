-- SNTL stations not lower than the site, closer than 200 km.
SELECT * FROM (
  SELECT s.site_id, t.station_id,
         2 * 6367.3 * asin(sqrt(least(1.0,
           pow(sin(radians(t.latitude - s.latitude) / 2), 2)
           + cos(radians(s.latitude)) * cos(radians(t.latitude))
             * pow(sin(radians(t.longitude - s.longitude) / 2), 2)))) AS distance_km
  FROM river_sites s CROSS JOIN station_meta t
  WHERE t.network = 'SNTL'
    AND TRY_CAST(trim(replace(t.elevation_ft, ',', '')) AS DOUBLE) >= s.elevation_ft)
WHERE distance_km < 200
