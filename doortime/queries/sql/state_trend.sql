SELECT state, start_date, end_date, count(*) AS facilities, avg(score_minutes) AS avg_minutes,
       median(score_minutes) AS median_minutes, national_median_minutes
FROM (
    SELECT *, median(score_minutes) OVER (PARTITION BY start_date, end_date)
                  AS national_median_minutes
    FROM {{parts/time_scores}} JOIN warehouse_hospitals USING (facility_id)
    WHERE measure_id = 'OP_18b'
)
GROUP BY ALL
