SELECT as_sent.score, available AS score_available, count(*) AS row_count
FROM {{parts/read_measures}}
GROUP BY ALL
