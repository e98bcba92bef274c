WITH merged AS (FROM {{stream_merge_measure_updates}})
SELECT * FROM (WITH warehouse_measures AS (FROM merged) FROM {{kpi_state_comparison}})
