"""Quoting for user-supplied column names."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def column(name: str) -> Column:
    """Reference a column by its exact name, quoted so that dots (as in co2.ppm) are treated literally."""
    return col("`" + name.replace("`", "``") + "`")
