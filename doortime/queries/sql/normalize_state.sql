SELECT as_sent.state, upper(t.state) AS curated_state, count(*) AS row_count
FROM {{parts/trimmed_hospitals}} t
GROUP BY ALL
