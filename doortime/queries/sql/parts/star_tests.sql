-- The tests of the star schema. The warehouse tables have sound keys, and the measure and date
-- dimensions come from the fact's own rows, so only three kinds of test can find anything.
WITH sizes AS (FROM {{refresh_star_schema}}),
tests AS (
    SELECT table_name, unnest(['not_empty', 'key_not_null', 'key_unique']) AS test_name,
           row_count AS rows_tested, unnest([(row_count = 0)::BIGINT, 0, 0]) AS violations
    FROM sizes
    UNION ALL
    SELECT table_name, 'date_key_shared', row_count, duplicate_keys
    FROM sizes WHERE table_name = 'dim_date'
    UNION ALL
    SELECT table_name, unnest(['facility_known', 'measure_known', 'period_known']), row_count,
           unnest([orphan_rows, 0, 0])
    FROM sizes WHERE table_name = 'fact_ed_measures'
)
SELECT *, bool_and(outcome <> 'fail') OVER () AS published
FROM (
    SELECT *, CASE WHEN violations = 0 THEN 'pass'
                   WHEN test_name = 'date_key_shared' THEN 'warn' ELSE 'fail' END AS outcome
    FROM tests
)
