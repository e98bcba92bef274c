SELECT * FROM warehouse_measures
