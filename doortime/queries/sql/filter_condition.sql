SELECT nullif(COLUMNS(*), '') FROM care_extract WHERE condition_name = 'Emergency Department'
