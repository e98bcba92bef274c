"""Emergency-department throughput analytics on Apache Spark.

Hospital quality extracts flow through four layers: landing, curated, warehouse and star schema.
The hospital mart on top of them feeds the KPIs, rankings and models.
"""

__version__ = "0.1.0"
