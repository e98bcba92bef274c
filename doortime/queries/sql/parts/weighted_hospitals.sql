-- The hospitals with an ED time, and the cases behind it.
SELECT facility_id, state, county, minutes AS ed_minutes, cases
FROM warehouse_hospitals JOIN {{parts/latest_rows}} USING (facility_id)
WHERE measure_id = 'OP_18b' AND minutes IS NOT NULL
