SELECT as_sent.county, as_sent.telephone_number, coalesce(t.county, 'UNKNOWN') AS curated_county,
       coalesce(t.telephone_number, 'UNKNOWN') AS curated_telephone, count(*) AS row_count
FROM {{parts/trimmed_hospitals}} t
GROUP BY ALL
