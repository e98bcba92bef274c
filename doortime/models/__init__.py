"""Statistical models of ED times. Spark aggregates the data; only parameters are collected."""
