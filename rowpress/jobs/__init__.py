"""Export jobs for a publishing site and its shop.

Each batch job takes a SparkSession and the folder containing the site's Parquet tables, and returns
a DataFrame describing its result. Jobs that write files also take a ``target`` folder, which
defaults to a new folder under ``spark.checkpoint.dir``. Jobs that return ``record_no`` read
their records back from the output files.
"""
