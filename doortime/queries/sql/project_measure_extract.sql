SELECT facility_id, condition_name, measure_id, measure_name, score, sample_size, footnote,
       start_date, end_date
FROM {{filter_condition}}
WHERE facility_id IS NOT NULL AND measure_id IS NOT NULL
