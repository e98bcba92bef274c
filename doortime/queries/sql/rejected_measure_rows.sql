SELECT as_sent.*,
       CASE WHEN facility_id IS NULL THEN 'missing_facility_id'
            WHEN measure_id IS NULL THEN 'missing_measure_id'
            WHEN first_day IS NULL THEN 'bad_start_date'
            WHEN last_day IS NULL THEN 'bad_end_date'
            WHEN is_time AND available AND number IS NULL THEN 'bad_score' END AS reason
FROM {{parts/read_measures}}
WHERE reason IS NOT NULL
