SELECT facility_id, facility_name AS name, address, city, state, zip_code AS zip, county,
       telephone_number AS phone
FROM warehouse_hospitals
