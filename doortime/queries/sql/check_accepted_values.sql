WITH verdicts AS (
    SELECT regexp_full_match(state, '[A-Z]{2}') AS state_is_two_capitals,
           regexp_full_match(zip_code, '\d{5}') AS zip_is_five_digits
    FROM warehouse_hospitals
    UNION ALL BY NAME
    SELECT measure_id IN ('EDV', 'OP_18a', 'OP_18b', 'OP_18c', 'OP_18d', 'OP_22', 'OP_23')
               AS measure_is_listed,
           start_date <= end_date AS period_runs_forward,
           CASE WHEN score_available AND measure_id = 'EDV'
                THEN (score_raw IN ('low', 'medium', 'high', 'very high')) IS TRUE
           END AS volume_is_a_label,
           CASE WHEN score_available AND measure_id IN ('OP_22', 'OP_23')
                THEN (regexp_full_match(score_raw, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                      AND try_cast(score_raw AS DOUBLE) BETWEEN 0 AND 100) IS TRUE
           END AS percent_is_in_range,
           CASE WHEN score_available AND measure_id IN ('OP_18a', 'OP_18b', 'OP_18c', 'OP_18d')
                THEN (score_numeric > 0 AND score_numeric <= 1440) IS TRUE
           END AS time_is_within_a_day
    FROM warehouse_measures
), counts AS (
    SELECT [count(COLUMNS(*)), count(nullif(COLUMNS(*), true))] AS "\0" FROM verdicts
)
SELECT CASE WHEN rule_name IN ('state_is_two_capitals', 'zip_is_five_digits')
            THEN 'warehouse_hospitals' ELSE 'warehouse_measures' END AS table_name,
       rule_name, figures[1] AS rows_checked, figures[2] AS violations
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME rule_name VALUE figures)
