SELECT as_sent.facility_name, t.facility_name AS curated_name, count(*) AS row_count
FROM {{parts/trimmed_hospitals}} t
GROUP BY ALL
