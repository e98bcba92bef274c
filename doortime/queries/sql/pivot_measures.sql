SELECT facility_id,
       max(label) FILTER (measure_id = 'EDV') AS ed_volume,
       max(minutes) FILTER (measure_id = 'OP_18a') AS all_patient_minutes,
       max(minutes) FILTER (measure_id = 'OP_18b') AS ed_minutes,
       max(minutes) FILTER (measure_id = 'OP_18c') AS psych_minutes,
       max(minutes) FILTER (measure_id = 'OP_18d') AS transfer_minutes,
       max(number) FILTER (measure_id = 'OP_22') AS left_unseen_pct,
       max(number) FILTER (measure_id = 'OP_23') AS head_ct_score
FROM {{parts/latest_rows}}
WHERE measure_id IN ('EDV', 'OP_18a', 'OP_18b', 'OP_18c', 'OP_18d', 'OP_22', 'OP_23')
GROUP BY facility_id
