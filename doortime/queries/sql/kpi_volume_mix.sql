SELECT ed_volume, count(*) AS facilities, count(*) / sum(count(*)) OVER () AS share
FROM {{hospital_mart}}
WHERE ed_volume IS NOT NULL
GROUP BY ed_volume
