-- Training rows with the features of the seasonal volume models, but for the drought rings.
WITH rows AS MATERIALIZED (SELECT * FROM /*@training_set_selection*/),
forecast_requests AS MATERIALIZED (SELECT site_id, issue_date FROM rows),
series AS MATERIALIZED (SELECT * FROM /*@climate_index_series_features*/),
latest AS MATERIALIZED (SELECT issue_date, component, value FROM /*@climate_index_features*/ WHERE source <> 'oni'),
idx AS (PIVOT latest ON component IN ('pdo', 'pna', 'INDEX_1', 'INDEX_3', 'INDEX_4', 'INDEX_5', 'INDEX_6', 'INDEX_7',
          'INDEX_8', 'INDEX_9', 'INDEX_10', 'NINO1+2', 'NINO3', 'NINO3_ANOM', 'NINO3.4', 'NINO3.4_ANOM', 'NINO4',
          'NINO4_ANOM') USING max(value) GROUP BY issue_date),
pos AS MATERIALIZED (SELECT * FROM /*@station_position_features*/),
sen AS MATERIALIZED (SELECT * FROM /*@sensor_station_features*/)
SELECT r.site_id, r.issue_date, r.issue_month, r.volume, sn.n_stations AS stations_count, s.latitude, s.longitude,
       s.elevation_ft AS elevation, s.basin_area_km2 AS basins_area,
       oni.autocorr1 AS anom_autocorr, oni.roll_max5 AS anom_roll_max5, oni.roll_mean5 AS anom_roll_mean5,
       oni.roll_min5 AS anom_roll_min5, idx.pdo AS pdo_index, pdo.roll_mean5 AS pdo_index_roll_mean5,
       pdo.roll_std7 AS pdo_index_roll_std7, idx.pna AS pna_index, pna.autocorr1 AS pna_index_autocorr,
       soi.roll_mean5 AS soi_roll_mean5, idx.INDEX_1 AS index_1, idx.INDEX_3 AS index_3, idx.INDEX_4 AS index_4,
       idx.INDEX_5 AS index_5, idx.INDEX_6 AS index_6, idx.INDEX_7 AS index_7, idx.INDEX_8 AS index_8,
       idx.INDEX_9 AS index_9, idx.INDEX_10 AS index_10, idx."NINO1+2" AS nino1_2, idx.NINO3 AS nino3,
       idx.NINO3_ANOM AS nino3_anom, idx."NINO3.4" AS nino3_4, idx."NINO3.4_ANOM" AS nino3_4_anom, idx.NINO4 AS nino4,
       idx.NINO4_ANOM AS nino4_anom, sn.prec_mean AS prec_daily, sn.wteq_mean AS wteq_daily,
       ps.elevation_ft AS elevation_station, ps.latitude AS latitude_station, ps.longitude AS longitude_station,
       ps.distance_km AS distance_station, pr.latitude AS latitude_station_rain, pr.longitude AS longitude_station_rain,
       pr.distance_km AS distance_station_rain, pw.latitude AS latitude_station_snow_wc,
       pw.longitude AS longitude_station_snow_wc, pw.distance_km AS distance_station_snow_wc,
       sr.value AS value_rain, sw.value AS value_snow_wc, v.ewm_mean7 AS volume_ewm_mean7,
       v.roll_max5 AS volume_roll_max5, v.roll_mean5 AS volume_roll_mean5, v.roll_min5 AS volume_roll_min5,
       v.roll_std7 AS volume_roll_std7, c.cos_2 AS cos_yr2_1, c.cos_3 AS cos_yr3_1, c.sin_2 AS sin_yr2_1,
       c.sin_3 AS sin_yr3_1
FROM rows r JOIN river_sites s USING (site_id)
LEFT JOIN /*@snow_station_features*/ sn ON sn.site_id = r.site_id AND sn.issue_date = r.issue_date
LEFT JOIN /*@volume_history_features*/ v ON v.site_id = r.site_id AND v.issue_date = r.issue_date
LEFT JOIN /*@cycle_features*/ c ON c.issue_date = r.issue_date
LEFT JOIN idx ON idx.issue_date = r.issue_date
LEFT JOIN series oni ON oni.issue_date = r.issue_date AND oni.source = 'oni' AND oni.component = 'ANOM'
LEFT JOIN series pdo ON pdo.issue_date = r.issue_date AND pdo.source = 'pdo'
LEFT JOIN series pna ON pna.issue_date = r.issue_date AND pna.source = 'pna'
LEFT JOIN series soi ON soi.issue_date = r.issue_date AND soi.source = 'soi'
LEFT JOIN pos ps ON ps.site_id = r.site_id AND ps.issue_date = r.issue_date AND ps.station_kind = 'snow'
LEFT JOIN pos pr ON pr.site_id = r.site_id AND pr.issue_date = r.issue_date AND pr.station_kind = 'RAIN'
LEFT JOIN pos pw ON pw.site_id = r.site_id AND pw.issue_date = r.issue_date AND pw.station_kind = 'SNOW WC'
LEFT JOIN sen sr ON sr.site_id = r.site_id AND sr.issue_date = r.issue_date AND sr.sensor_type = 'RAIN'
LEFT JOIN sen sw ON sw.site_id = r.site_id AND sw.issue_date = r.issue_date AND sw.sensor_type = 'SNOW WC'
