SELECT state, count(ed_minutes) AS facilities, avg(ed_minutes) AS avg_minutes,
       median(ed_minutes) AS median_minutes, max(ed_minutes) AS max_minutes
FROM {{hospital_mart}}
GROUP BY state
