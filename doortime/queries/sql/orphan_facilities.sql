SELECT facility_id, count(*) AS row_count, count(*) FILTER (score_available) AS available_rows,
       min(end_date) AS first_end_date, max(end_date) AS last_end_date
FROM warehouse_measures ANTI JOIN warehouse_hospitals USING (facility_id)
GROUP BY facility_id
