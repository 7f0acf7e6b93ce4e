"""Process the run reports that external models log per window: runtimes and extra metadata."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    isnull,
    max_by,
    posexplode,
    sort_array,
    struct,
)

from castgauge.functions.numbers import defined
from castgauge.functions.text import first_matching_name
from castgauge.operators.logs import standing
from castgauge.operators.predictions import ENTRY_KEY

_TIME_COLUMNS = ["training_time_s", "inference_time_s"]


def match_reports(report_log: DataFrame, summaries: DataFrame) -> DataFrame:
    """Match the latest reports to summaries and add `reason`: why a report is unmatched, or null if it matches."""
    reports = standing(report_log, [*ENTRY_KEY, "window_idx"], "report_id")
    checks = {
        "no scored submission of this task and model": isnull("num_windows"),
        "no such window": ~col("window_idx").between(0, col("num_windows") - 1),
    }
    joined = reports.join(
        summaries.select(*ENTRY_KEY, "num_windows"), ENTRY_KEY, "left"
    )
    return joined.withColumn("reason", first_matching_name(checks)).drop("num_windows")


def with_reports(summaries: DataFrame, reports: DataFrame) -> DataFrame:
    """Add `n_reports`, the total reported runtimes, and `extra_info` with the latest value for each name."""
    totals = reports.groupBy(*ENTRY_KEY).agg(
        count("*").alias("n_reports"),
        *(defined(F.sum(defined(name))).alias(name) for name in _TIME_COLUMNS)
    )
    entries = reports.select(
        *ENTRY_KEY, "report_id", posexplode("extra_info").alias("place", "entry")
    )
    latest_entries = (
        entries.filter("entry.name IS NOT NULL")
        .groupBy(*ENTRY_KEY, "entry.name")
        .agg(max_by("entry", struct("report_id", "place")).alias("entry"))
    )
    extra_info = latest_entries.groupBy(*ENTRY_KEY).agg(
        sort_array(collect_list("entry")).alias("extra_info")
    )
    joined = summaries.join(totals, ENTRY_KEY, "left").join(
        extra_info, ENTRY_KEY, "left"
    )
    return joined.fillna(0, ["n_reports"]).withColumn(
        "extra_info", coalesce("extra_info", array())
    )
