-- Every loaded row in which a time measure has a value.
SELECT facility_id, measure_id, start_date, end_date, score_numeric AS score_minutes
FROM warehouse_measures
WHERE measure_id IN ('OP_18a', 'OP_18b', 'OP_18c', 'OP_18d')
  AND score_available AND score_numeric IS NOT NULL
