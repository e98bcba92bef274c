SELECT update_id, published_at, facility_id, measure_id, start_date, end_date,
       lag(score_raw) OVER history AS old_score, score_raw AS new_score,
       CASE WHEN lag(score_available) OVER history > score_available THEN 'withdrawn'
            WHEN lag(score_available) OVER history < score_available THEN 'supplied'
            ELSE 'restated' END AS change_kind
FROM (FROM warehouse_measures UNION BY NAME FROM measure_updates)
WINDOW history AS (PARTITION BY facility_id, measure_id, start_date, end_date
                   ORDER BY published_at NULLS FIRST, update_id)
QUALIFY row_number() OVER history > 1 AND old_score IS DISTINCT FROM new_score
