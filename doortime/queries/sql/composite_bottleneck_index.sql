WITH standings AS (
    SELECT facility_id, measure_id,
           (rank() OVER (PARTITION BY measure_id ORDER BY value) - 1)
               / count(*) OVER (PARTITION BY measure_id) AS standing
    FROM (
        SELECT facility_id, unnest(['OP_18b', 'OP_18c', 'OP_18d', 'OP_22']) AS measure_id,
               unnest([ed_minutes, psych_minutes, transfer_minutes, left_unseen_pct]) AS value
        FROM {{hospital_mart}}
    )
    WHERE value IS NOT NULL
)
SELECT facility_id, count(*)::INTEGER AS measures_used, avg(standing) AS bottleneck_index,
       first(measure_id ORDER BY standing DESC, measure_id) AS worst_measure,
       max(standing) AS worst_standing
FROM standings
GROUP BY facility_id
