-- Every row of every layer, rebuilt from the warehouse tables, with its key and content as text.
SELECT 'warehouse_hospitals' AS table_name, facility_id AS key, to_json(t)::VARCHAR AS content,
       NULL::DOUBLE AS minutes
FROM warehouse_hospitals t
UNION ALL
SELECT 'warehouse_measures', json_array(facility_id, measure_id, start_date, end_date)::VARCHAR,
       to_json(t)::VARCHAR, score_numeric
FROM warehouse_measures t
UNION ALL
SELECT 'dim_hospital', facility_id, to_json(t)::VARCHAR, NULL FROM {{dim_hospital}} t
UNION ALL
SELECT 'dim_measure', measure_id, to_json(t)::VARCHAR, NULL FROM {{dim_measure}} t
UNION ALL
SELECT 'dim_date', start_date || '/' || end_date, to_json(t)::VARCHAR, NULL FROM {{dim_date}} t
UNION ALL
SELECT 'fact_ed_measures', json_array(facility_id, measure_id, start_date, end_date)::VARCHAR,
       to_json(t)::VARCHAR, score_numeric
FROM {{fact_ed_measures}} t
UNION ALL
SELECT 'hospital_mart', facility_id, to_json(t)::VARCHAR, ed_minutes FROM {{hospital_mart}} t
UNION ALL
SELECT 'refresh_dashboard_cube', json_array(grain, state, ed_volume)::VARCHAR,
       json_array(facilities, reporting_facilities, median_ed_minutes)::VARCHAR, NULL
FROM {{refresh_dashboard_cube}}
