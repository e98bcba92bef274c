SELECT condition_name, facility_id, measure_id, first_day AS start_date, last_day AS end_date,
       strftime(first_day, '%Y%m%d')::BIGINT AS date_key, score AS score_raw,
       available AS score_available, number AS score_value, sample_size, footnote
FROM {{parts/read_source}}
WHERE as_sent.condition_name
      IN ('Emergency Department', 'Sepsis Care', 'Electronic Clinical Quality Measure')
  AND facility_id IS NOT NULL AND measure_id IS NOT NULL
  AND first_day IS NOT NULL AND last_day IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY condition_name, facility_id, measure_id, first_day, last_day
    ORDER BY measure_name NULLS LAST, score NULLS LAST, sample_size NULLS LAST,
             footnote NULLS LAST) = 1
