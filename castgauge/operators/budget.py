"""Greedily admit queued downloads in order within a storage budget, skipping those that don't fit.

The rule is sequential: whether a row fits depends on every earlier decision. It is evaluated in passes that each at
least halve the remaining budget. A row is *small* if it needs at most half the remaining budget. Up to the first small
row that overflows or large row that fits (the *breakpoint*), every small row is admitted and every large row rejected,
so one running total finds that point. Either case leaves less than half the remaining budget. There are therefore at
most as many passes as the budget has bits, each over only the rows that could still fit. Once those are few enough to
broadcast, a single task processes them sequentially.
"""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import broadcast, col, isnotnull, lit, struct, when

from castgauge.operators.joins import is_broadcastable
from castgauge.operators.ordered import OrderedGroups
from castgauge.sources.storage import materialize


def admit_within_budget(
    queue: DataFrame, order_by: Sequence[str], budget_bytes: int, used_bytes: int = 0
) -> DataFrame:
    """Add `decision` and cumulative `used_bytes` to rows with `size_bytes`. `order_by` must be a unique sort key."""
    queue = materialize(queue, "queue").withColumn("_place", struct(*order_by))
    admitted_bytes = when(col("_admitted"), col("size_bytes")).otherwise(0)
    flagged = materialize(
        _with_admitted(queue, list(order_by), budget_bytes - used_bytes), "admitted"
    )
    totals = (
        OrderedGroups.of(flagged, [], "_place")
        .with_running_total("_taken", admitted_bytes)
        .to_frame()
    )

    cumulative_bytes = col("_taken") + used_bytes
    decision = (
        when(cumulative_bytes - admitted_bytes >= budget_bytes, "budget_exhausted")
        .when(col("_admitted"), "admitted")
        .otherwise("too_large")
    )
    return totals.withColumns(
        {"decision": decision, "used_bytes": cumulative_bytes}
    ).drop("_place", "_admitted", "_taken")


def _with_admitted(
    queue: DataFrame, order_by: list[str], remaining_bytes: int
) -> DataFrame:
    size = col("size_bytes")
    sort_key = col("_place")
    is_admitted = size == 0
    is_pending = lit(True)
    while not is_broadcastable(
        candidates := queue.where(is_pending & size.between(1, remaining_bytes))
    ):
        is_small = size <= remaining_bytes // 2
        breakpoint_row = _find_first_breakpoint(candidates, is_small, remaining_bytes)
        if breakpoint_row is None:
            return queue.withColumn("_admitted", is_admitted | (is_pending & is_small))
        breakpoint_key = struct(*map(lit, breakpoint_row["_place"])).cast(
            queue.schema["_place"].dataType
        )
        is_admitted |= is_pending & when(is_small, sort_key < breakpoint_key).otherwise(
            sort_key == breakpoint_key
        )
        is_pending = sort_key > breakpoint_key
        remaining_bytes -= int(breakpoint_row["_spent"])
    admitted_keys = _admit_sequentially(
        candidates.select(*order_by, "size_bytes"), order_by, remaining_bytes
    ).withColumn("_walked", lit(True))
    flagged = queue.join(broadcast(admitted_keys), order_by, "left")
    return flagged.withColumn("_admitted", is_admitted | isnotnull("_walked")).drop(
        "_walked"
    )


def _find_first_breakpoint(
    candidates: DataFrame, is_small: Column, remaining_bytes: int
) -> Row | None:
    """Return the `_place` of the first small row that overflows or large row that fits, and bytes `_spent` through it."""
    size = col("size_bytes")
    running_total = col("_small_bytes")
    small_size = when(is_small, size).otherwise(0).cast("decimal(20, 0)")
    totals = (
        OrderedGroups.of(candidates, [], "_place")
        .with_running_total("_small_bytes", small_size)
        .to_frame()
    )
    breakpoints = totals.where(
        when(is_small, running_total > remaining_bytes).otherwise(
            running_total + size <= remaining_bytes
        )
    )
    spent_bytes = when(is_small, running_total - size).otherwise(running_total + size)
    return (
        breakpoints.select("_place", spent_bytes.alias("_spent"))
        .orderBy("_place")
        .first()
    )


def _admit_sequentially(
    candidates: DataFrame, order_by: list[str], budget_bytes: int
) -> DataFrame:
    """Return the keys of the admitted rows. Runs in a single task, so the caller must check that the input is small."""

    def select_admitted(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order_by)
        remaining_bytes = budget_bytes
        admitted_mask = []
        for size in pdf["size_bytes"].tolist():
            admitted_mask.append(size <= remaining_bytes)
            remaining_bytes -= size * admitted_mask[-1]
        return pdf.loc[admitted_mask, order_by]

    return candidates.groupBy().applyInPandas(
        select_admitted, candidates.select(*order_by).schema
    )
