SELECT as_sent.zip_code, lpad(t.zip_code, 5, '0') AS curated_zip, count(*) AS row_count
FROM {{parts/trimmed_hospitals}} t
GROUP BY ALL
