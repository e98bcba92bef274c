SELECT * FROM {{standardize_measures}}
