SELECT facility_id, measure_id, measure_name, first_day AS start_date, last_day AS end_date,
       CASE WHEN is_time THEN number END AS score_numeric, score AS score_raw,
       available AS score_available, sample_size, footnote
FROM {{parts/surviving_measures}}
