SELECT facility_id, measure_id, start_date, end_date, state, score_minutes,
       count(*) OVER peers AS ranked_facilities,
       rank() OVER (peers ORDER BY score_minutes DESC) AS national_rank,
       rank() OVER (PARTITION BY measure_id, start_date, end_date, state
                    ORDER BY score_minutes DESC) AS state_rank
FROM {{parts/time_scores}} JOIN warehouse_hospitals USING (facility_id)
WINDOW peers AS (PARTITION BY measure_id, start_date, end_date)
