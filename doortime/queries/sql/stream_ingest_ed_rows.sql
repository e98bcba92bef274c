SELECT * FROM {{project_measure_extract}}
