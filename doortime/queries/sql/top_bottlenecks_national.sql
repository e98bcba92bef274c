SELECT national_rank, facility_id, name, state, ed_minutes
FROM {{hospital_mart}}
WHERE national_rank <= 10
