"""Jobs over the stored tables: each function takes ``(spark, data_dir)`` and returns the
result DataFrame.  ``data_dir`` holds one Parquet table per name (``app_log.parquet``...).
"""
