-- Each row of offered_measures with the first column that breaks a rule of the warehouse table.
SELECT *,
       CASE WHEN coalesce(length(facility_id) > 10, true) THEN 'facility_id'
            WHEN coalesce(length(measure_id) > 50, true) THEN 'measure_id'
            WHEN length(measure_name) > 500 THEN 'measure_name'
            WHEN length(score_raw) > 50 THEN 'score_raw'
            WHEN length(sample_size) > 50 THEN 'sample_size'
            WHEN length(footnote) > 10 THEN 'footnote' END AS refused_column
FROM offered_measures
