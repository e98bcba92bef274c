SELECT 'hospital' AS extract_name, * FROM {{dedup_hospital_reference}}
UNION ALL BY NAME
SELECT 'measure' AS extract_name, * FROM {{project_measure_extract}}
