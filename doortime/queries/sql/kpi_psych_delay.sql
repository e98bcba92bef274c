SELECT count(psych_minutes) AS facilities, avg(psych_minutes) AS avg_minutes
FROM {{hospital_mart}}
