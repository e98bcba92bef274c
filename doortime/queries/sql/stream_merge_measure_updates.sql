SELECT * EXCLUDE (received_at)
FROM (FROM warehouse_measures UNION ALL BY NAME FROM measure_updates)
QUALIFY row_number() OVER (PARTITION BY facility_id, measure_id, start_date, end_date
                           ORDER BY published_at DESC NULLS LAST, update_id DESC) = 1
