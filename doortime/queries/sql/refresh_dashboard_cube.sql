SELECT ['state_volume', 'state', 'volume', 'national'][grouping(state, ed_volume) + 1] AS grain,
       state, ed_volume, count(*) AS facilities, count(ed_minutes) AS reporting_facilities,
       avg(ed_minutes) AS avg_ed_minutes, median(ed_minutes) AS median_ed_minutes,
       avg(psych_minutes) AS avg_psych_minutes, avg(transfer_minutes) AS avg_transfer_minutes,
       avg(left_unseen_pct) AS avg_left_unseen_pct
FROM {{hospital_mart}}
GROUP BY CUBE (state, ed_volume)
