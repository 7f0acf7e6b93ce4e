"""Broadcast and salted joins for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from castgauge.functions.names import column
from castgauge.session import (
    MAX_BROADCAST_BYTES,
    MAX_BROADCAST_ROWS,
    get_setting,
    get_parallelism,
)

_SALT = "_salt"
_SALTS_PER_TASK = 4
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether `df` is within the broadcast row and byte limits. Reading stops one row past the row limit.

    Variable-width values are sized as JSON, and other values count as eight bytes. Only the sizes are collected.
    """
    max_bytes = get_setting(df.sparkSession, MAX_BROADCAST_BYTES)
    fixed_bytes = 8 * len(df.columns)
    max_rows = min(
        get_setting(df.sparkSession, MAX_BROADCAST_ROWS), max_bytes // fixed_bytes
    )
    variable_width_columns = [
        column(field.name)
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    ]
    if not variable_width_columns:
        return df.offset(max_rows).isEmpty()
    row_sizes = df.select(octet_length(to_json(struct(*variable_width_columns)))).take(
        max_rows + 1
    )
    return (
        len(row_sizes) <= max_rows
        and sum(fixed_bytes + size for (size,) in row_sizes) <= max_bytes
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is small enough; otherwise joins with it shuffle as usual."""
    return broadcast(df) if is_broadcastable(df) else df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join (inner or left) a large DataFrame to a lookup table that has few rows per key but may have many keys.

    A small lookup is broadcast to avoid shuffling `df`. Otherwise `df` is salted with a hash of `salt_columns` to
    distribute hot keys across all tasks, and each lookup row is replicated only to the salts used by its key.
    `keys_from` is an optional DataFrame that is cheaper to scan for those salts and contains every key in `df`.

    The lookup is evaluated twice, so materialize it if it is expensive to compute.
    """
    if is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), list(on), how)
    salt = pmod(
        xxhash64(*salt_columns), lit(_SALTS_PER_TASK * get_parallelism(df.sparkSession))
    ).alias(_SALT)
    salted_keys_df = (
        (df if keys_from is None else keys_from).select(*on, salt).distinct()
    )
    salted_lookup_df = salted_keys_df.join(lookup_df, list(on))
    return (
        df.select("*", salt)
        .join(salted_lookup_df.hint("merge"), [*on, _SALT], how)
        .drop(_SALT)
    )
