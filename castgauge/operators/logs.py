"""Deduplicate change logs, whose numbered writes may arrive late, be duplicated or be superseded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from castgauge.functions.names import column


def standing(log_df: DataFrame, keys: Sequence[str], write_id_column: str) -> DataFrame:
    """Return the latest record for each key, treating null keys as equal.

    Uses an aggregation instead of a window so that frequently updated keys are partially aggregated before the shuffle.
    """
    value_columns = [
        name for name in log_df.columns if name not in keys and name != write_id_column
    ]
    latest_values = [
        max_by(column(name), write_id_column).alias(name) for name in value_columns
    ]
    return log_df.groupBy(*keys).agg(
        F.max(write_id_column).alias(write_id_column), *latest_values
    )
