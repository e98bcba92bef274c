SELECT as_sent.start_date, as_sent.end_date, first_day, last_day, count(*) AS row_count
FROM {{parts/read_measures}}
GROUP BY ALL
