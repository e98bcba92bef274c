SELECT facility_id, measure_id, start_date, end_date, count(*) AS row_count,
       count(DISTINCT [condition_name, measure_name, score, sample_size, footnote]) AS versions,
       count(DISTINCT [score]) AS distinct_scores
FROM {{parts/read_measures}}
WHERE facility_id || measure_id || start_date || end_date IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
