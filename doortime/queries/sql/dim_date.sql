SELECT DISTINCT date_key, start_date, end_date FROM {{fact_ed_measures}}
