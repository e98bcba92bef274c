SELECT * EXCLUDE (measure_name, update_id, published_at),
       strftime(start_date, '%Y%m%d')::BIGINT AS date_key
FROM {{stream_merge_measure_updates}} ANTI JOIN warehouse_measures USING (start_date, end_date)
