SELECT facility_id, ed_minutes, national_rank,
       CASE WHEN ed_minutes IS NOT NULL THEN count(ed_minutes) OVER () END AS national_size
FROM {{hospital_mart}}
