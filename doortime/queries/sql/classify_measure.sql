SELECT measure_id,
       CASE WHEN measure_id = 'EDV' THEN 'Volume'
            WHEN measure_id IN ('OP_18a', 'OP_18b', 'OP_18c', 'OP_18d') THEN 'Time-Based (Minutes)'
            WHEN measure_id = 'OP_22' THEN 'Rate'
            WHEN measure_id = 'OP_23' THEN 'Process Compliance' END AS measure_category,
       count(*) AS row_count
FROM warehouse_measures
GROUP BY measure_id
