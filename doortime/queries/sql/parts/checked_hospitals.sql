-- Each row of offered_hospitals with the first column that breaks a rule of the warehouse table.
SELECT *,
       CASE WHEN coalesce(length(facility_id) > 10, true) THEN 'facility_id'
            WHEN coalesce(length(facility_name) > 200, true) THEN 'facility_name'
            WHEN length(address) > 200 THEN 'address'
            WHEN length(city) > 100 THEN 'city'
            WHEN length(state) > 2 THEN 'state'
            WHEN length(zip_code) > 10 THEN 'zip_code'
            WHEN length(county) > 100 THEN 'county'
            WHEN length(telephone_number) > 20 THEN 'telephone_number' END AS refused_column
FROM offered_hospitals
