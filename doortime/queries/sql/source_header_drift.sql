WITH found AS (
    SELECT file_id, value AS header_name, count(*) AS times
    FROM {{parts/delivered_fields}} WHERE record_no = 1 GROUP BY ALL
), expected AS (
    SELECT file_id, header_name, column_no FROM source_files, {{parts/expected_headers}}
)
SELECT file_id, file_name, header_name,
       CASE WHEN column_no IS NULL THEN 'unexpected'
            WHEN times IS NULL THEN 'missing'
            WHEN times > 1 THEN 'repeated' END AS problem
FROM found FULL JOIN expected USING (file_id, header_name) JOIN source_files USING (file_id)
WHERE problem IS NOT NULL
