WITH measure_rows AS (
    SELECT 'warehouse_measures' AS table_name, * FROM warehouse_measures
    UNION ALL BY NAME
    SELECT 'measure_updates' AS table_name, * FROM measure_updates
), orphans AS (
    SELECT table_name, 'facility_id' AS column_name, facility_id AS missing
    FROM measure_rows ANTI JOIN warehouse_hospitals USING (facility_id)
    UNION ALL
    SELECT table_name, 'measure_id', measure_id
    FROM measure_rows ANTI JOIN warehouse_measures USING (measure_id)
    UNION ALL
    SELECT table_name, 'date_key', start_date::VARCHAR
    FROM measure_rows ANTI JOIN warehouse_measures USING (start_date)
)
SELECT table_name, column_name, count(missing) AS violations,
       count(DISTINCT missing) AS missing_keys
FROM (
    SELECT table_name, unnest(['facility_id', 'measure_id', 'date_key']) AS column_name
    FROM (SELECT unnest(['warehouse_measures', 'measure_updates']) AS table_name)
)
LEFT JOIN orphans USING (table_name, column_name)
GROUP BY ALL
