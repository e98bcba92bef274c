-- The nine checks on the landing extracts.
WITH hospitals AS (FROM {{parts/trimmed_hospitals}}), measures AS (FROM {{parts/read_measures}})
SELECT 1 AS check_no, 'landing_hospitals' AS table_name, 'not_empty' AS rule_name,
       NULL::VARCHAR AS column_name, count(*) AS rows_checked, (count(*) = 0)::BIGINT AS violations
FROM hospitals
UNION ALL
SELECT 2, 'landing_hospitals', 'not_null', 'facility_id', count(*), count(*) - count(facility_id)
FROM hospitals
UNION ALL
SELECT 3, 'landing_hospitals', 'unique_key', NULL, (SELECT count(*) FROM hospitals), count(*)
FROM (SELECT 1 FROM hospitals GROUP BY facility_id HAVING count(*) > 1)
UNION ALL
SELECT 4, 'landing_measures', 'not_empty', NULL, count(*), (count(*) = 0)::BIGINT
FROM measures
UNION ALL
SELECT 5, 'landing_measures', 'not_null', 'facility_id', count(*), count(*) - count(facility_id)
FROM measures
UNION ALL
SELECT 6, 'landing_measures', 'not_null', 'measure_id', count(*), count(*) - count(measure_id)
FROM measures
UNION ALL
SELECT 7, 'landing_measures', 'not_null', 'start_date', count(*), count(*) - count(first_day)
FROM measures
UNION ALL
SELECT 8, 'landing_measures', 'not_null', 'end_date', count(*), count(*) - count(last_day)
FROM measures
UNION ALL
SELECT 9, 'landing_measures', 'unique_key', NULL, (SELECT count(*) FROM measures), count(*)
FROM (SELECT 1 FROM measures
      GROUP BY facility_id, measure_id, first_day, last_day HAVING count(*) > 1)
