WITH entries AS (
    SELECT *,
           [facility_name, address, city, state, zip_code, county, telephone_number] AS attributes
    FROM (FROM warehouse_hospitals UNION ALL BY NAME FROM hospital_updates)
    QUALIFY row_number() OVER (PARTITION BY facility_id, published_at ORDER BY update_id DESC) = 1
), versions AS (
    FROM entries
    QUALIFY attributes IS DISTINCT FROM
            lag(attributes) OVER (PARTITION BY facility_id ORDER BY published_at NULLS FIRST)
)
SELECT facility_id, facility_name, address, city, state, zip_code, county, telephone_number,
       row_number() OVER history AS version_no, published_at AS valid_from,
       lead(published_at) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM versions
WINDOW history AS (PARTITION BY facility_id ORDER BY published_at NULLS FIRST)
