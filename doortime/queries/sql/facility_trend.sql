SELECT facility_id, measure_id, count(*) AS observations, avg(score_minutes) AS avg_minutes,
       regr_slope(score_minutes, years) AS minutes_per_year,
       regr_intercept(score_minutes, years) + minutes_per_year * max(years) AS fitted_last_minutes
FROM (SELECT *, (end_date - DATE '2020-01-01') / 365.25 AS years FROM {{parts/time_scores}})
GROUP BY facility_id, measure_id
HAVING count(DISTINCT end_date) >= 3
