WITH fact AS (FROM {{multi_condition_fact}}),
usable AS (
    FROM {{parts/read_source}}
    WHERE as_sent.condition_name
          IN ('Emergency Department', 'Sepsis Care', 'Electronic Clinical Quality Measure')
      AND facility_id IS NOT NULL AND measure_id IS NOT NULL
      AND first_day IS NOT NULL AND last_day IS NOT NULL
),
landing_hospitals AS (
    SELECT facility_id, facility_name, address, city, state, zip_code, county, telephone_number
    FROM usable
),
warehouse_hospitals AS (FROM {{standardize_hospitals}}),
warehouse_measures AS (FROM usable)
SELECT * EXCLUDE (uses), uses AS fact_rows
FROM (
    SELECT 'dim_hospital' AS table_name, *
    FROM {{dim_hospital}}
    JOIN (SELECT facility_id, count(*) AS uses FROM fact GROUP BY ALL) USING (facility_id)
    UNION ALL BY NAME
    SELECT 'dim_measure' AS table_name, condition_name, measure_id,
           min(measure_name) AS measure_name, measure_category,
           count(DISTINCT (facility_id, first_day, last_day)) AS uses
    FROM usable JOIN {{classify_measure}} USING (measure_id)
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'dim_date' AS table_name, date_key, start_date, end_date, count(*) AS uses
    FROM fact
    GROUP BY ALL
)
