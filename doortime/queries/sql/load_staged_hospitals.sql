SELECT fields[1] AS facility_id, fields[2] AS facility_name, fields[3] AS address,
       fields[4] AS city, fields[5] AS state, fields[6] AS zip_code, fields[7] AS county,
       fields[8] AS telephone_number
FROM {{parts/staged_fields}} ANTI JOIN {{load_error_report}} USING (target_table, file_id)
WHERE target_table = 'HOSPITAL_STANDARDIZED'
