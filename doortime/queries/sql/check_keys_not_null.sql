SELECT * EXCLUDE (check_no) FROM {{parts/landing_checks}} WHERE rule_name = 'not_null'
