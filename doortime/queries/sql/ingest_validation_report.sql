WITH measure AS (FROM {{filter_condition}}),
hospital AS (SELECT DISTINCT facility_id FROM measure),
checks (check_no, table_name, rule_name, column_name, rows_checked, violations) AS (
    SELECT 1, 'hospital', 'not_empty', NULL, count(*), (count(*) = 0)::BIGINT FROM hospital
    UNION ALL
    SELECT 2, 'hospital', 'not_null', 'facility_id', count(*), count(*) - count(facility_id)
    FROM hospital
    UNION ALL
    SELECT 3, 'measure', 'not_empty', NULL, count(*), (count(*) = 0)::BIGINT FROM measure
    UNION ALL
    SELECT 4, 'measure', 'not_null', 'facility_id', count(*), count(*) - count(facility_id)
    FROM measure
    UNION ALL
    SELECT 5, 'measure', 'not_null', 'measure_id', count(*), count(*) - count(measure_id)
    FROM measure
)
SELECT *, check_no IS NOT DISTINCT FROM (SELECT min(check_no) FROM checks WHERE violations > 0)
          AS stops_job
FROM checks
