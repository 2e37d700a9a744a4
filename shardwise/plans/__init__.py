"""End-to-end jobs. Each takes ``(spark, data_dir)`` -- the folder holding the input tables
as ``<name>.parquet`` -- writes whatever the job writes below ``spark.checkpoint.dir`` and
returns its result as a DataFrame."""
