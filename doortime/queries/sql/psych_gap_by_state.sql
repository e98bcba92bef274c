SELECT state, count(*) AS facilities, count(*) FILTER (gap > 0) AS longer_facilities,
       avg(gap) AS avg_gap_minutes, median(gap) AS median_gap_minutes, max(gap) AS max_gap_minutes
FROM (SELECT state, psych_minutes - ed_minutes AS gap FROM {{hospital_mart}})
WHERE gap IS NOT NULL
GROUP BY state
