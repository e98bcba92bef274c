-- The landing row that is kept for each complete key.
FROM {{parts/read_measures}}
WHERE facility_id IS NOT NULL AND measure_id IS NOT NULL
  AND first_day IS NOT NULL AND last_day IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY facility_id, measure_id, first_day, last_day
    ORDER BY condition_name NULLS LAST, measure_name NULLS LAST, score NULLS LAST,
             sample_size NULLS LAST, footnote NULLS LAST) = 1
