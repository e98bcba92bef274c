SELECT fields[1] AS facility_id, fields[2] AS measure_id, fields[3] AS measure_name,
       try_cast(fields[4] AS DATE) AS start_date, try_cast(fields[5] AS DATE) AS end_date,
       try_cast(fields[6] AS DOUBLE) AS score_numeric, fields[7] AS score_raw,
       lower(fields[8]) = 'true' AS score_available, fields[9] AS sample_size,
       fields[10] AS footnote
FROM {{parts/staged_fields}} ANTI JOIN {{load_error_report}} USING (target_table, file_id)
WHERE target_table = 'ED_THROUGHPUT_STANDARDIZED'
