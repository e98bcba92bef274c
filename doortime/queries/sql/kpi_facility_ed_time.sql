SELECT facility_id, name, state, ed_minutes, avg(ed_minutes) OVER () AS national_avg_minutes
FROM {{hospital_mart}}
