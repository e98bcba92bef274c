WITH kept AS (
    SELECT * REPLACE (file_id::VARCHAR AS file_id) FROM {{read_source_csv}}
    WHERE condition_name = 'Emergency Department'
      AND facility_id IS NOT NULL AND measure_id IS NOT NULL
),
landing_measures AS (FROM kept),
landing_hospitals AS (
    SELECT file_id, facility_id, facility_name, address, city, state, zip_code, county,
           telephone_number
    FROM kept
    QUALIFY row_number() OVER (
        PARTITION BY file_id, facility_id
        ORDER BY facility_name, address, city, state, zip_code, county, telephone_number) = 1
),
offered_hospitals AS (
    SELECT nullif(COLUMNS(*), 'NULL')
    FROM (
        SELECT file_id, facility_id, facility_name, address, city, upper(t.state) AS state,
               lpad(t.zip_code, 5, '0') AS zip_code, coalesce(t.county, 'UNKNOWN') AS county,
               coalesce(t.telephone_number, 'UNKNOWN') AS telephone_number
        FROM {{parts/trimmed_hospitals}} t
        WHERE facility_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY file_id, facility_id
            ORDER BY facility_name, address, city, t.state, t.zip_code, t.county,
                     t.telephone_number) = 1
    )
),
offered_measures AS (
    SELECT nullif(COLUMNS('_id|measure_name|sample_size|footnote'), 'NULL'),
           first_day AS start_date, last_day AS end_date,
           CASE WHEN is_time THEN number END AS score_numeric,
           nullif(score, 'NULL') AS score_raw, available AS score_available
    FROM (
        FROM {{parts/read_measures}}
        WHERE facility_id IS NOT NULL AND measure_id IS NOT NULL
          AND first_day IS NOT NULL AND last_day IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY file_id, facility_id, measure_id, first_day, last_day
            ORDER BY measure_name, score, sample_size, footnote) = 1
    )
),
all_rows AS (
    SELECT 'warehouse_hospitals' AS table_name, *
    FROM (FROM warehouse_hospitals UNION ALL BY NAME FROM {{parts/checked_hospitals}})
    UNION ALL BY NAME
    SELECT 'warehouse_measures' AS table_name, *
    FROM (FROM warehouse_measures UNION ALL BY NAME FROM {{parts/checked_measures}})
)
SELECT table_name, file_id::BIGINT AS file_id, refused_column, facility_id, facility_name, address,
       city, state, zip_code, county, telephone_number, measure_id, measure_name, start_date,
       end_date, score_numeric, score_raw, score_available, sample_size, footnote
FROM all_rows
QUALIFY refused_column IS NOT NULL OR row_number() OVER (
    PARTITION BY table_name, refused_column, facility_id, measure_id, start_date, end_date
    ORDER BY file_id::BIGINT DESC NULLS LAST) = 1
