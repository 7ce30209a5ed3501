"""Ready-to-run jobs that take a session and a directory of Parquet tables and return a DataFrame.

Jobs that write output also take an `output_dir`, which defaults to a new directory
under `spark.checkpoint.dir`.
"""
