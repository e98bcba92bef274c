SELECT measure_id, min(measure_name) AS measure_name, measure_category
FROM warehouse_measures JOIN {{classify_measure}} USING (measure_id)
GROUP BY ALL
