WITH cells AS (
    SELECT column_name, cell, true AS present,
           nullif(regexp_replace(cell, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS value
    FROM care_extract UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(present) AS row_count,
       count(present) - count(cell) AS null_rows,
       count(cell) - count(value) AS blank_rows,
       count(*) FILTER (cell <> value) AS padded_rows,
       count(DISTINCT value) AS distinct_values,
       max(length(value)) AS max_length
FROM (SELECT column_name FROM (DESCRIBE care_extract)) LEFT JOIN cells USING (column_name)
GROUP BY column_name
