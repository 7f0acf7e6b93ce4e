"""Spark job entry points.

Each job takes a SparkSession and a data directory and returns a DataFrame. Jobs that also write tables accept an
`output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""
