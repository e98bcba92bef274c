SELECT DISTINCT update_id, published_at, facility_id, state, u.end_date,
       u.score_numeric AS ed_minutes, b.minutes AS baseline_minutes
FROM measure_updates u
JOIN {{parts/latest_rows}} b USING (facility_id, measure_id)
JOIN warehouse_hospitals USING (facility_id)
WHERE measure_id = 'OP_18b' AND u.score_available AND b.minutes > 0
  AND u.end_date >= b.end_date AND u.score_numeric >= 1.25 * b.minutes
