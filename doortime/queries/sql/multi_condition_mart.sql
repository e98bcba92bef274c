SELECT facility_id,
       max(score_value) FILTER (condition_name LIKE 'Emergency%' AND measure_id = 'OP_18b')
           AS ed_minutes,
       count(score_value) FILTER (condition_name LIKE 'Sepsis%') AS sepsis_measures,
       avg(score_value) FILTER (condition_name LIKE 'Sepsis%') AS sepsis_avg_score,
       count(score_value) FILTER (condition_name LIKE 'Electronic%') AS electronic_measures,
       avg(score_value) FILTER (condition_name LIKE 'Electronic%') AS electronic_avg_score
FROM (
    FROM {{multi_condition_fact}}
    QUALIFY row_number() OVER (PARTITION BY facility_id, condition_name, measure_id
                               ORDER BY end_date DESC, start_date DESC) = 1
)
GROUP BY facility_id
