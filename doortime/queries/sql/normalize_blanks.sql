SELECT facility_id, condition_name, measure_id, measure_name, score, sample_size, footnote,
       start_date, end_date
FROM {{parts/read_measures}}
