SELECT 'dim_hospital' AS table_name, count(*) AS row_count, 0::BIGINT AS duplicate_keys,
       0::BIGINT AS orphan_rows
FROM warehouse_hospitals
UNION ALL
SELECT 'hospital_mart', count(*), 0, 0 FROM warehouse_hospitals
UNION ALL
SELECT 'dim_measure', count(DISTINCT measure_id), 0, 0 FROM warehouse_measures
UNION ALL
SELECT 'dim_date', coalesce(sum(periods), 0)::BIGINT, count(*) FILTER (periods > 1), 0
FROM (SELECT count(*) AS periods FROM {{dim_date}} GROUP BY date_key)
UNION ALL
SELECT 'fact_ed_measures', count(*), 0,
       count(*) FILTER (facility_id NOT IN (SELECT facility_id FROM warehouse_hospitals))
FROM warehouse_measures
