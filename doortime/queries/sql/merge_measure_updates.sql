SELECT m.* EXCLUDE (published_at),
       CASE WHEN w.facility_id IS NULL THEN 'inserted'
            WHEN (m.measure_name, m.score_numeric, m.score_raw, m.score_available, m.sample_size,
                  m.footnote) IS DISTINCT FROM
                 (w.measure_name, w.score_numeric, w.score_raw, w.score_available, w.sample_size,
                  w.footnote) THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM {{stream_merge_measure_updates}} m
LEFT JOIN warehouse_measures w USING (facility_id, measure_id, start_date, end_date)
