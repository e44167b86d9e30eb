-- Active station-years without any stored reading.
SELECT a.station_id, m.network, a.fy, a.fy_start, a.fy_end
FROM /*@station_fy_availability*/ a JOIN station_meta m USING (station_id)
WHERE NOT EXISTS (SELECT 1 FROM snow_daily s
                  WHERE replace(regexp_extract(s.station_file, '([^/]+?)(\.csv)?$', 1), '_', ':') = a.station_id
                    AND CAST(regexp_extract(s.station_file, 'FY(\d+)', 1) AS INTEGER) = a.fy)
  AND NOT EXISTS (SELECT 1 FROM sensor_obs o
                  WHERE o.station_id = a.station_id
                    AND year(timezone('UTC', o.obs_time) + INTERVAL 3 MONTH) = a.fy)
