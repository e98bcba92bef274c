SELECT *,
       (sum(score_minutes) OVER series - min(score_minutes) OVER series
        - max(score_minutes) OVER series) / (count(*) OVER series - 2) AS usual_minutes,
       end_date = max(end_date) OVER series AS is_latest
FROM {{parts/time_scores}}
WINDOW series AS (PARTITION BY facility_id, measure_id)
QUALIFY count(*) OVER series >= 5
    AND score_minutes NOT BETWEEN usual_minutes / 3 AND usual_minutes * 3
