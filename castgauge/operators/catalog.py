"""Dataset catalog operations: prioritization, download status, mirror deduplication and metadata backfill."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    min_by,
    nullif,
    regexp_extract,
    replace,
    struct,
    when,
)

from castgauge.functions.text import matching_names, strip
from castgauge.functions.urls import Hosts
from castgauge.operators.joins import lookup_join
from castgauge.operators.matching import find_candidate_matches
from castgauge.sources.catalog_store import merge_download_records
from castgauge.sources.tables import read_table

# Task types by priority tier. Unlisted or missing types fall into the lowest tier.
TIERS = {
    1: [
        "forecasting",
        "time series forecasting",
        "probabilistic forecasting",
        "anomaly detection",
    ],
    2: ["regression", "imputation", "prediction"],
}
LOWEST_TIER = 3

# A dataset is off topic if all of its task types are in this list.
OFF_TOPIC_TYPES = [
    "classification",
    "image classification",
    "text classification",
    "object detection",
    "language modeling",
    "nlp",
    "sentiment analysis",
    "machine translation",
    "question answering",
    "named entity recognition",
    "text generation",
]

MIRROR_MARKER = "(Mirror)"
SUITE_SOURCE = "suite_"
CURATED_SOURCE = "curated/"
PAPER_FIELDS = ["publisher", "organization", "pub_year"]
DESCRIPTIVE_FIELDS = [*PAPER_FIELDS, "doi"]


def with_priority(datasets: DataFrame, dataset_tasks: DataFrame) -> DataFrame:
    """Add each dataset's priority `tier` and `active` flag.

    An active dataset is marked KEEP, has a homepage, and is not skipped, suite-sourced, synthetic or off topic.
    """
    task_type = lower("task_type")
    tier = coalesce(
        *(when(task_type.isin(types), tier) for tier, types in TIERS.items())
    )
    priorities = dataset_tasks.groupBy("dataset_id").agg(
        F.min(tier).alias("tier"),
        bool_and(task_type.isin(OFF_TOPIC_TYPES)).alias("off_topic"),
    )
    is_active = (
        (col("enrich_skip") == 0)
        & (col("dedup_action") == "KEEP")
        & (col("homepage") != "")
        & ~lower("source_name").startswith(SUITE_SOURCE)
        & ~lower("dataset_origin").eqNullSafe("synthetic")
        & ~col("off_topic").eqNullSafe(True)
    )
    joined = datasets.join(priorities, "dataset_id", "left")
    return joined.withColumns(
        {"tier": coalesce("tier", lit(LOWEST_TIER)), "active": is_active}
    ).drop("off_topic")


def with_downloads(datasets: DataFrame, downloads: DataFrame) -> DataFrame:
    """Left join each dataset's download record, defaulting `status` to pending."""
    return datasets.join(downloads, "dataset_id", "left").fillna("pending", ["status"])


def read_catalog(
    spark: SparkSession, data_dir: str, downloads: DataFrame | None = None
) -> DataFrame:
    """Read all datasets with their `tier`, `active` flag and download record (from the download log by default)."""
    if downloads is None:
        downloads = merge_download_records(read_table(spark, data_dir, "download_log"))
    datasets = read_table(spark, data_dir, "datasets")
    dataset_tasks = read_table(spark, data_dir, "dataset_tasks")
    return with_downloads(with_priority(datasets, dataset_tasks), downloads)


def matches_dataset(identifier: int | str) -> Column:
    """Return a predicate that matches a string against `unified_id`, or an integer against `dataset_id`."""
    return (
        col("unified_id" if isinstance(identifier, str) else "dataset_id") == identifier
    )


def is_awaiting_download() -> Column:
    """Return a predicate for active datasets with no successful or running download."""
    return col("active") & ~col("status").isin("success", "running")


def in_tier(tier: int | None) -> Column:
    """Return a predicate for datasets in `tier`. None matches all datasets."""
    return lit(True) if tier is None else col("tier") == tier


def with_overrides(
    datasets: DataFrame, default_target: str, defaults: Column
) -> DataFrame:
    """Add `target_name`, `horizon`, `seasonality` and `max_series`, preferring manual overrides to defaults."""
    return datasets.withColumns(
        {
            "target_name": coalesce("overrides.target", lit(default_target)),
            "horizon": coalesce("overrides.horizon", defaults["horizon"]),
            "seasonality": coalesce("overrides.seasonality", defaults["seasonality"]),
            "max_series": col("overrides.max_series"),
        }
    )


def resolve_mirrors(datasets: DataFrame) -> DataFrame:
    """Map each mirror to the canonical dataset with the same title, and mark it SKIP if one exists.

    Candidates are deduplicated by title before the join to avoid fan-out on titles with many copies.
    """
    is_mirror = col("title").contains(MIRROR_MARKER)
    source = col("source_name")
    dataset_id = col("dataset_id")
    preferred_id = when(
        source.contains(SUITE_SOURCE) | source.contains(CURATED_SOURCE), dataset_id
    )
    canonical = (
        datasets.filter(~is_mirror & (col("dedup_action") == "KEEP"))
        .groupBy(lower("title").alias("clean_title"))
        .agg(coalesce(F.max(preferred_id), F.min(dataset_id)).alias("canonical_id"))
    )
    base_title = replace(replace("title", lit(f" {MIRROR_MARKER}")), lit(MIRROR_MARKER))
    mirrors = datasets.filter(is_mirror).withColumn(
        "clean_title", lower(strip(base_title))
    )
    has_canonical = isnotnull("canonical_id")
    return lookup_join(
        mirrors, canonical, ["clean_title"], ["dataset_id"], "left"
    ).select(
        "dataset_id",
        when(has_canonical, "SKIP")
        .otherwise(col("dedup_action"))
        .alias("dedup_action"),
        "canonical_id",
        when(has_canonical, "SKIP_SAME_PAPER").alias("reason"),
    )


def _coalesce_by_precedence(
    texts: DataFrame, sources: DataFrame, fields: list[str], output_column: str
) -> DataFrame:
    """Build a struct per dataset of each field's first non-null value, by `ref_id`, among the matching sources.

    A source matches if the dataset's `text` contains its `pattern`.
    """
    matches = lookup_join(
        find_candidate_matches(texts, sources), sources, ["pattern"], ["dataset_id"]
    )
    first_values = [
        min_by(field, when(isnotnull(field), col("ref_id"))).alias(field)
        for field in fields
    ]
    return matches.groupBy("dataset_id").agg(struct(*first_values).alias(output_column))


def fill_metadata(
    datasets: DataFrame, publications: DataFrame, hosts: Hosts
) -> DataFrame:
    """Backfill null metadata fields and add `filled_by`, the rules that filled a value in each row.

    The rules apply in order: copy fields from the known paper that `paper_url` links to; look up the publisher by the
    prefix of the original DOI; extract the DOI from a `paper_url` that points to the DOI resolver.
    """
    url_prefixes = [f"{hosts.preprints}/{page}/" for page in ("abs", "pdf")]
    url_patterns = explode(
        array(*(lower(concat(lit(prefix), "code")) for prefix in url_prefixes))
    )
    papers = publications.filter("kind = 'paper'").withColumn("pattern", url_patterns)
    urls = datasets.select("dataset_id", lower("paper_url").alias("text"))
    urls = urls.filter(col("text").contains(hosts.preprints.lower()))

    doi_prefixes = publications.filter("kind = 'doi_prefix'").withColumnRenamed(
        "code", "pattern"
    )
    dois = datasets.filter("publisher IS NULL").select(
        "dataset_id", col("doi").alias("text")
    )

    doi_url_regex = rf"(?s)\Ahttps?://{re.escape(hosts.doi)}/(10\..*)"
    linked_doi = nullif(strip(regexp_extract("paper_url", doi_url_regex, 1)), lit(""))

    paper = col("_paper")
    doi_prefix = col("_prefix")
    filled = {field: coalesce(field, paper[field]) for field in PAPER_FIELDS}
    rules = {
        "paper": greatest(
            *(isnull(field) & paper[field].isNotNull() for field in PAPER_FIELDS)
        ),
        "doi_prefix": filled["publisher"].isNull()
        & doi_prefix["publisher"].isNotNull(),
        "doi_link": isnull("doi") & linked_doi.isNotNull(),
    }
    filled |= {
        "publisher": coalesce(filled["publisher"], doi_prefix["publisher"]),
        "doi": coalesce("doi", linked_doi),
    }
    return (
        datasets.join(
            _coalesce_by_precedence(urls, papers, PAPER_FIELDS, "_paper"),
            "dataset_id",
            "left",
        )
        .join(
            _coalesce_by_precedence(dois, doi_prefixes, ["publisher"], "_prefix"),
            "dataset_id",
            "left",
        )
        .withColumns({**filled, "filled_by": matching_names(rules)})
        .select(*datasets.columns, "filled_by")
    )
