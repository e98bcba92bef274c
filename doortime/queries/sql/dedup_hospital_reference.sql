SELECT facility_id, facility_name, address, city, state, zip_code, county, telephone_number
FROM {{filter_condition}}
WHERE facility_id IS NOT NULL AND measure_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY facility_id
    ORDER BY facility_name NULLS LAST, address NULLS LAST, city NULLS LAST, state NULLS LAST,
             zip_code NULLS LAST, county NULLS LAST, telephone_number NULLS LAST) = 1
