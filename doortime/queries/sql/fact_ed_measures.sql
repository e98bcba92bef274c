SELECT * EXCLUDE (measure_name), strftime(start_date, '%Y%m%d')::BIGINT AS date_key
FROM warehouse_measures
