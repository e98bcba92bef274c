-- The most recent loaded row of each facility and measure, with its values if they are available.
SELECT *,
       CASE WHEN score_available THEN score_numeric END AS minutes,
       CASE WHEN score_available THEN score_raw END AS label,
       CASE WHEN score_available
             AND regexp_full_match(score_raw, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND isfinite(try_cast(score_raw AS DOUBLE))
            THEN try_cast(score_raw AS DOUBLE) END AS number,
       CASE WHEN regexp_full_match(sample_size, '\d{1,9}')
            THEN sample_size::BIGINT ELSE 0 END AS cases
FROM warehouse_measures
QUALIFY row_number() OVER (PARTITION BY facility_id, measure_id
                           ORDER BY end_date DESC, start_date DESC) = 1
