"""End-to-end jobs. Every job takes a SparkSession and the folder holding the
catalogue tables (`<data_dir>/<table>.parquet`) plus keyword parameters with
the defaults the analysis uses, and returns a DataFrame."""
