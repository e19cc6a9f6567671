"""lakeworks: clickstream analytics, table maintenance, incremental pipelines
with quality rules and change capture, and governed views, written as plain
PySpark DataFrame / SQL / Structured Streaming jobs.

Every query function takes ``(spark, data_dir)`` where ``data_dir`` is a
folder of Parquet tables, one ``<table>.parquet`` per table, and returns a
lazy ``DataFrame``.
"""

__version__ = "0.1.0"
