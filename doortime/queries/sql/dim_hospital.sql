SELECT * FROM {{stg_hospital}}
