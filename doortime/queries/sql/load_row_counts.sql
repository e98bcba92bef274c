SELECT 'HOSPITAL_STANDARDIZED' AS table_name, count(*) AS row_count FROM warehouse_hospitals
UNION ALL
SELECT 'ED_THROUGHPUT_STANDARDIZED', count(*) FROM warehouse_measures
