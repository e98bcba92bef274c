SELECT state, state_rank, facility_id, name, ed_minutes, national_rank
FROM {{hospital_mart}}
WHERE state_rank <= 10
