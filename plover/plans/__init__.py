"""Named analysis jobs.  Each takes ``(spark, data_dir, ...parameters)`` and
returns a DataFrame; ``data_dir`` holds one Parquet file per input table."""
