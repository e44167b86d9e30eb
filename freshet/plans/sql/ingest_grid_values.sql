-- Dated grid rows, -999 as null for the percentile products.
SELECT product, CAST(DATE '1900-01-01' + CAST(time_days AS INTEGER) AS DATE) AS day, lat, lon,
       CASE WHEN product IN ('gws_inst', 'rtzsm_inst', 'sfsm_inst') AND value = -999 THEN NULL
            ELSE value END AS value
FROM grid_values
