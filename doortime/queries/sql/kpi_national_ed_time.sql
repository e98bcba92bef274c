SELECT count(ed_minutes) AS facilities, avg(ed_minutes) AS avg_minutes,
       median(ed_minutes) AS median_minutes
FROM {{hospital_mart}}
