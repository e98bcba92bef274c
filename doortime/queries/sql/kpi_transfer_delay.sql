SELECT count(transfer_minutes) AS facilities, avg(transfer_minutes) AS avg_minutes
FROM {{hospital_mart}}
