SELECT facility_id, state, ed_minutes, state_rank,
       CASE WHEN ed_minutes IS NOT NULL
            THEN count(ed_minutes) OVER (PARTITION BY state) END AS state_size
FROM {{hospital_mart}}
