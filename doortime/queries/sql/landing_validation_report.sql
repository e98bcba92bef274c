SELECT * EXCLUDE (rows_checked), violations = 0 AS passed FROM {{parts/landing_checks}}
