-- Each stage's result takes the name of the table that the next stage reads.
WITH landing_hospitals AS (FROM {{dedup_hospital_reference}}),
landing_measures AS (FROM {{project_measure_extract}}),
warehouse_hospitals AS (
    FROM (SELECT nullif(COLUMNS(*), 'NULL') FROM {{standardize_hospitals}})
    WHERE length(facility_id) <= 10 AND length(facility_name) <= 200
      AND (length(address) > 200 OR length(city) > 100 OR length(state) > 2
           OR length(county) > 100 OR length(telephone_number) > 20) IS NOT TRUE
),
warehouse_measures AS (
    FROM (
        SELECT nullif(COLUMNS('_id|measure_name|score_raw|sample_size|footnote'), 'NULL'),
               start_date, end_date, score_numeric, score_available
        FROM {{standardize_measures}}
    )
    WHERE length(facility_id) <= 10 AND length(measure_id) <= 50
      AND (length(measure_name) > 500 OR length(score_raw) > 50 OR length(sample_size) > 50
           OR length(footnote) > 10) IS NOT TRUE
)
SELECT * FROM {{hospital_mart}}
