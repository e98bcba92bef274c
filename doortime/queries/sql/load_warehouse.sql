WITH loaded AS (
    SELECT 'HOSPITAL_STANDARDIZED' AS target_table, count(*) AS row_count
    FROM {{load_staged_hospitals}}
    UNION ALL
    SELECT 'ED_THROUGHPUT_STANDARDIZED', count(*) FROM {{load_staged_measures}}
), aborted AS (
    SELECT DISTINCT target_table, file_id, true AS is_aborted FROM {{load_error_report}}
)
SELECT target_table AS table_name, row_count, count(file_id) - count(is_aborted) AS files_loaded,
       count(is_aborted) AS files_aborted
FROM loaded
LEFT JOIN (SELECT DISTINCT target_table, file_id FROM staged_records) USING (target_table)
LEFT JOIN aborted USING (target_table, file_id)
GROUP BY ALL
