SELECT count(left_unseen_pct) AS facilities, avg(left_unseen_pct) AS avg_pct
FROM {{hospital_mart}}
