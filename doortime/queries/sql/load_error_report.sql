WITH records AS (
    SELECT *,
           CASE target_table
               WHEN 'HOSPITAL_STANDARDIZED' THEN ['10', '200', '200', '100', '2', '10', '100', '20']
               ELSE ['10', '50', '500', 'date', 'date', 'number', '50', 'boolean', '50', '10']
           END AS kinds
    FROM {{parts/staged_fields}}
), cells AS (
    SELECT *, unnest(fields) AS value, unnest(kinds) AS kind,
           generate_subscripts(kinds, 1)::INTEGER AS field_no
    FROM records
    WHERE len(fields) = len(kinds)
)
SELECT target_table, file_id, record_no, 0 AS field_no, 'malformed_record' AS rule_name
FROM records
WHERE len(fields) IS DISTINCT FROM len(kinds)
UNION ALL
SELECT target_table, file_id, record_no, field_no,
       CASE WHEN value IS NULL THEN CASE WHEN field_no <= 2 THEN 'required' END
            WHEN length(value) > try_cast(kind AS INTEGER) THEN 'too_long'
            WHEN kind = 'date' AND NOT (regexp_full_match(value, '\d{4}-\d\d-\d\d')
                 AND value NOT LIKE '0000%' AND try_cast(value AS DATE) IS NOT NULL) THEN 'bad_type'
            WHEN kind = 'number'
                 AND NOT (regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND coalesce(isfinite(try_cast(value AS DOUBLE)), false)) THEN 'bad_type'
            WHEN kind = 'boolean' AND lower(value) NOT IN ('true', 'false') THEN 'bad_type'
       END AS rule_name
FROM cells
WHERE rule_name IS NOT NULL
