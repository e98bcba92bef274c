SELECT start_date, date_key, count(*) AS row_count FROM {{fact_ed_measures}} GROUP BY ALL
