"""End-to-end jobs: each reads a folder of Parquet tables and returns a DataFrame.

Every job takes ``(spark, data_dir)``.  Jobs with a sink write it to a fresh
folder under the session's shared folder (``spark.checkpoint.dir``) and
return the written data read back, so the returned DataFrame is exactly what
was stored and later actions do not recompute the job.
"""
