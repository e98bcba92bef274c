WITH earlier AS (FROM {{parts/all_layers}}),
offered_hospitals AS (FROM hospital_updates),
offered_measures AS (FROM measure_updates),
merged_hospitals AS (
    WITH hospital_updates AS (
        SELECT * EXCLUDE (refused_column) FROM {{parts/checked_hospitals}}
        WHERE refused_column IS NULL)
    SELECT * EXCLUDE (change_kind) FROM {{merge_hospital_updates}}
),
merged_measures AS (
    WITH measure_updates AS (
        SELECT * EXCLUDE (refused_column) FROM {{parts/checked_measures}}
        WHERE refused_column IS NULL)
    SELECT * EXCLUDE (update_id, published_at) FROM {{stream_merge_measure_updates}}
),
rebuilt AS (
    WITH warehouse_hospitals AS (FROM merged_hospitals),
         warehouse_measures AS (FROM merged_measures)
    FROM {{parts/all_layers}}
),
compared AS (
    SELECT table_name, e.content AS old_row, r.content AS new_row, r.minutes
    FROM earlier e FULL JOIN rebuilt r USING (table_name, key)
)
SELECT table_name, count(old_row) AS rows_before, count(new_row) AS rows_after,
       count(new_row) FILTER (old_row IS NULL) AS rows_added,
       count(old_row) FILTER (new_row IS NULL) AS rows_removed,
       count(*) FILTER (old_row <> new_row) AS rows_changed, sum(minutes) AS minutes_after
FROM unnest(['warehouse_hospitals', 'warehouse_measures', 'dim_hospital', 'dim_measure', 'dim_date',
             'fact_ed_measures', 'hospital_mart', 'refresh_dashboard_cube']) layers(table_name)
LEFT JOIN compared USING (table_name)
GROUP BY table_name
