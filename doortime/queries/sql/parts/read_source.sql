-- Every source row, read by the rules for landing measure rows.
WITH landing_measures AS (FROM care_extract)
FROM {{parts/read_measures}}
