-- Every staged record but the headers, with its list of values. A malformed record has no list.
SELECT target_table, file_id, record_no,
       CASE WHEN regexp_full_match(record_text || ',', '(((?:"[^"]*")+|[^",\r\n]*),)+') THEN
           list_transform(
               regexp_extract_all(record_text || ',', '((?:"[^"]*")+|[^,]*),', 1),
               lambda field: nullif(nullif(
                   CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END,
                   ''), 'NULL'))
       END AS fields
FROM staged_records
WHERE record_no <> 1
  AND target_table IN ('HOSPITAL_STANDARDIZED', 'ED_THROUGHPUT_STANDARDIZED')
