"""End-to-end jobs and queries over a folder of staged tables.

Every query takes ``(spark, data_dir)``, reads the staged tables of that folder
and returns a DataFrame; the warehouse tables it needs are derived with Spark
from staging in the same plan.
"""
