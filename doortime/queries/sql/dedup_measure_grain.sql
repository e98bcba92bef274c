SELECT facility_id, condition_name, measure_id, measure_name, score, sample_size, footnote,
       first_day AS start_date, last_day AS end_date
FROM {{parts/surviving_measures}}
