SELECT as_sent.condition_name AS condition_name, measure_id, count(*) AS row_count,
       count(*) - count(score) AS missing_rows,
       count(score) FILTER (NOT available) AS marker_rows,
       count(number) AS number_rows,
       count(*) FILTER (available AND number IS NULL) AS text_rows,
       min(number) AS min_number, max(number) AS max_number
FROM {{parts/read_source}}
GROUP BY as_sent.condition_name, measure_id
