SELECT facility_id, facility_name, address, city, upper(state) AS state,
       lpad(zip_code, 5, '0') AS zip_code, coalesce(county, 'UNKNOWN') AS county,
       coalesce(telephone_number, 'UNKNOWN') AS telephone_number
FROM (
    FROM {{parts/trimmed_hospitals}}
    WHERE facility_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY facility_id
        ORDER BY facility_name NULLS LAST, address NULLS LAST, city NULLS LAST, state NULLS LAST,
                 zip_code NULLS LAST, county NULLS LAST, telephone_number NULLS LAST) = 1
)
