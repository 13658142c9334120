"""Ready-made jobs over the raw feeds.

Each job is a function ``(spark, tables_dir) -> DataFrame`` that reads the
feeds it needs from ``tables_dir`` (one parquet folder per feed), runs the
operators and returns the result.  Jobs that must leave tables behind write
them under the shared checkpoint folder and return what they wrote.
"""
