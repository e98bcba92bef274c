SELECT t.*, p.score_minutes AS prior_minutes, t.score_minutes - p.score_minutes AS change_minutes,
       100 * change_minutes / nullif(p.score_minutes, 0) AS change_pct
FROM {{parts/time_scores}} t
JOIN {{parts/time_scores}} p
  ON p.facility_id = t.facility_id AND p.measure_id = t.measure_id
 AND p.start_date = t.start_date - INTERVAL 1 YEAR AND p.end_date = t.end_date - INTERVAL 1 YEAR
