WITH earlier AS (FROM {{hospital_mart}}),
merged_hospitals AS (FROM {{merge_hospital_updates}}),
merged_measures AS (FROM {{stream_merge_measure_updates}}),
rebuilt AS (
    WITH warehouse_hospitals AS (FROM merged_hospitals),
         warehouse_measures AS (FROM merged_measures)
    FROM {{hospital_mart}}
)
SELECT facility_id, r.name, r.state, r.ed_minutes, r.national_rank, r.state_rank,
       e.ed_minutes AS previous_ed_minutes, e.national_rank AS previous_national_rank,
       e.state_rank AS previous_state_rank
FROM rebuilt r LEFT JOIN earlier e USING (facility_id)
