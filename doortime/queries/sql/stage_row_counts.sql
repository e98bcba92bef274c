WITH landing_measures AS (FROM {{project_measure_extract}}),
     landing_hospitals AS (FROM {{dedup_hospital_reference}})
SELECT 'source' AS stage_name, count(*) AS row_count FROM care_extract
UNION ALL SELECT 'ed_rows', count(*) FROM {{filter_condition}}
UNION ALL SELECT 'measure_extract', count(*) FROM landing_measures
UNION ALL SELECT 'hospital_reference', count(*) FROM landing_hospitals
UNION ALL SELECT 'hospital_standardized', count(*) FROM {{standardize_hospitals}}
UNION ALL SELECT 'measure_standardized', count(*) FROM {{standardize_measures}}
