-- Every field of every record of the delivered files. Record 1 is the header.
WITH lines AS (
    SELECT file_id, unnest(found) AS line, generate_subscripts(found, 1) AS line_no
    FROM (
        SELECT file_id,
               regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''),
                                  '(?:"[^"]*"|[^"\n])+') AS found
        FROM source_files
    )
), records AS (
    SELECT file_id,
           row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS record_no,
           regexp_extract_all(regexp_replace(line, '\r$', '') || ',',
                              '((?:"[^"]*")+|[^,]*),', 1) AS found
    FROM lines
    WHERE line <> chr(13)
)
SELECT file_id, record_no, field_no,
       CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END AS value
FROM (SELECT *, unnest(found) AS field, generate_subscripts(found, 1) AS field_no FROM records)
