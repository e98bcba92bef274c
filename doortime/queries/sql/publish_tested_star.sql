WITH of_known_facilities AS (
    FROM warehouse_measures WHERE facility_id IN (SELECT facility_id FROM warehouse_hospitals)
)
SELECT 'strict' AS run_mode, * FROM {{parts/star_tests}}
UNION ALL
SELECT 'lenient', *
FROM (WITH warehouse_measures AS (FROM of_known_facilities) FROM {{parts/star_tests}})
