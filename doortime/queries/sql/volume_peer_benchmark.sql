SELECT *, ed_minutes > peer_q3 + 1.5 * (peer_q3 - peer_q1)
          OR ed_minutes < peer_q1 - 1.5 * (peer_q3 - peer_q1) AS is_outlier
FROM (
    SELECT facility_id, ed_volume, ed_minutes, count(*) OVER label AS peers,
           rank() OVER (label ORDER BY ed_minutes DESC) AS peer_rank,
           quantile_cont(ed_minutes, 0.25) OVER label AS peer_q1,
           quantile_cont(ed_minutes, 0.5) OVER label AS peer_median,
           quantile_cont(ed_minutes, 0.75) OVER label AS peer_q3
    FROM {{hospital_mart}}
    WHERE ed_volume IS NOT NULL AND ed_minutes IS NOT NULL
    WINDOW label AS (PARTITION BY ed_volume)
)
