SELECT measure_id, score, CASE WHEN is_time THEN number END AS score_numeric, count(*) AS row_count
FROM {{parts/read_measures}}
GROUP BY ALL
