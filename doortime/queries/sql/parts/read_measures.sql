-- Every landing measure row without padding, with the days and the number read from it.
SELECT *,
       CASE WHEN regexp_full_match(start_date, '\d\d/\d\d/\d{4}') AND start_date NOT LIKE '%0000'
            THEN try_strptime(start_date, '%m/%d/%Y')::DATE END AS first_day,
       CASE WHEN regexp_full_match(end_date, '\d\d/\d\d/\d{4}') AND end_date NOT LIKE '%0000'
            THEN try_strptime(end_date, '%m/%d/%Y')::DATE END AS last_day,
       CASE WHEN regexp_full_match(score, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND isfinite(try_cast(score AS DOUBLE))
            THEN try_cast(score AS DOUBLE) END AS number,
       coalesce(score NOT IN ('Not Available', 'N/A'), false) AS available,
       coalesce(measure_id IN ('OP_18a', 'OP_18b', 'OP_18c', 'OP_18d'), false) AS is_time
FROM (
    SELECT nullif(regexp_replace(COLUMNS(*), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ''),
           landing_measures AS as_sent
    FROM landing_measures
)
