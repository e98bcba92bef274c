WITH fields AS (FROM {{parts/delivered_fields}}), picked AS (
    SELECT file_id, field_no, column_no
    FROM fields JOIN {{parts/expected_headers}} ON value = header_name
    WHERE record_no = 1
    WINDOW file AS (PARTITION BY file_id)
    QUALIFY count(*) OVER file = 16 AND count(DISTINCT column_no) OVER file = 16
), records AS (
    SELECT file_id, list(nullif(value, '') ORDER BY column_no) AS v
    FROM (SELECT DISTINCT file_id, record_no FROM fields WHERE record_no > 1)
    JOIN picked USING (file_id)
    LEFT JOIN fields USING (file_id, record_no, field_no)
    GROUP BY file_id, record_no
)
SELECT file_id, v[1] AS facility_id, v[2] AS facility_name, v[3] AS address, v[4] AS city,
       v[5] AS state, v[6] AS zip_code, v[7] AS county, v[8] AS telephone_number,
       v[9] AS condition_name, v[10] AS measure_id, v[11] AS measure_name, v[12] AS score,
       v[13] AS sample_size, v[14] AS footnote, v[15] AS start_date, v[16] AS end_date
FROM records
