SELECT table_name, rows_read, rows_rejected,
       rows_read - rows_rejected - rows_written AS rows_duplicate, rows_written
FROM (
    SELECT 'hospital_standardized' AS table_name, count(*) AS rows_read,
           count(*) - count(facility_id) AS rows_rejected,
           count(DISTINCT facility_id) AS rows_written
    FROM {{parts/trimmed_hospitals}}
    UNION ALL
    SELECT 'ed_throughput_standardized', count(*),
           count(*) FILTER (facility_id IS NULL OR measure_id IS NULL
                            OR first_day IS NULL OR last_day IS NULL),
           (SELECT count(*) FROM {{parts/surviving_measures}})
    FROM {{parts/read_measures}}
)
