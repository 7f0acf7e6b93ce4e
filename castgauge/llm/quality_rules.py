"""Quality rules with adaptive thresholds per language and source, implemented entirely in Spark SQL.

Typical word lengths and symbol ratios vary across languages and sites, so the cutoffs are not fixed. Each signal is
bounded by Tukey's fences, computed from its quartiles per language and source. The quartiles come from mergeable
sketches that are partially aggregated in each task, so a source that dominates the corpus does not cause skew.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    grouping_id,
    least,
    length,
    lit,
    octet_length,
    percentile_approx,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from castgauge.operators.joins import lookup_join
from castgauge.sources.storage import materialize

BASE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_WORD = r"[^\x20\x09-\x0D]+"


class Signal(NamedTuple):
    """A ratio of two counts. `least_spread` is an IQR floor that keeps the fences apart in low-variance groups."""

    part: str
    whole: str
    least_spread: float
    has_lower_fence: bool = False


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", 0.5, has_lower_fence=True),
    "symbols": Signal("n_symbols", "n_words", 0.05),
    "duplicate_lines": Signal("n_dup_lines", "n_lines", 0.15),
    "repeated_words": Signal("n_repeat_words", "n_words", 0.12),
}


def text_counts(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return `passthrough_cols` and counts computed over each full `text`. Null is treated as empty.

    Words are delimited by ASCII whitespace. `n_lines` counts non-blank lines, `n_dup_lines` counts those that duplicate
    an earlier line, and `n_repeat_words` counts the words covered by any word trigram that occurs more than once.
    """
    text = coalesce(col("text"), lit(""))
    tokenized = documents.select(
        struct(*passthrough_cols).alias("kept"),
        regexp_extract_all(text, lit(_WORD), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(_WORD)).alias("lines"),
        (
            octet_length(text) - octet_length(regexp_replace(text, "[#*$%&|<>]+", ""))
        ).alias("n_symbols"),
    )
    # Each array has its own projection and is used more than once, so the optimizer won't recompute it per element.
    words = col("words")
    trigrams = col("windows")
    starts = col("starts")
    start_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))

    def build_trigram(word: Column, i: Column) -> Column:
        return struct(
            concat_ws(" ", word, words[i + 1], words[i + 2]).alias("text"),
            i.alias("at"),
        )

    def matches_adjacent(trigram: Column, i: Column) -> Column:
        return (trigram["text"] == get(trigrams, i - 1)["text"]) | (
            trigram["text"] == get(trigrams, i + 1)["text"]
        )

    indexed_trigrams = transform(start_words, build_trigram)
    repeated_trigrams = F.filter(trigrams, matches_adjacent)
    # To avoid double counting, each repeated trigram covers only the words up to the next one, capped at three.
    words_covered = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, lit(3))
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": col("n_symbols"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": aggregate(words_covered, lit(0), lambda acc, x: acc + x),
    }
    return (
        tokenized.withColumn("windows", sort_array(indexed_trigrams))
        .withColumn("starts", sort_array(repeated_trigrams["at"]))
        .select(
            "kept.*",
            *(count.cast("long").alias(name) for name, count in counts.items()),
        )
    )


def _ratio(signal: Signal) -> Column:
    return try_divide(signal.part, signal.whole)


@dataclass(frozen=True)
class QualityRules:
    """A text fails the base rules if it has under `min_words` words or over `max_repeat_percent` percent repeated words.

    The remaining texts determine the fences, `reach` IQRs beyond the quartiles, and are checked against them. A
    (language, source) group with fewer than `min_group_size` such texts falls back to the language's fences, and a
    language below that size falls back to the corpus-wide fences. Null is treated as a regular language or source.
    The quartiles have a relative rank error of at most 1 / `accuracy`.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    reach: float = 3.0
    min_group_size: int = 100
    accuracy: int = 10_000

    def judge(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, the base counts, `base_failed`, `kept` and `outliers` (out-of-bounds signals) for every row.

        Texts are read once and never shuffled. Duplicate rows are counted separately, and the fences are inclusive.
        """
        too_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * col(
            "n_words"
        )
        counts = text_counts(documents, "doc_id", "lang", "source")
        counts = materialize(counts, "text-counts").withColumns(
            {
                "base_failed": (col("n_words") < self.min_words) | too_repetitive,
                "group": struct("lang", "source"),
            }
        )
        fences = materialize(
            self.fences(counts.filter(~col("base_failed"))), "quality-fences"
        )
        violations = [
            when(
                ~_ratio(signal).between(col(name)["low"], col(name)["high"]), lit(name)
            )
            for name, signal in SIGNALS.items()
        ]
        return (
            lookup_join(counts, fences, ["group"], ["doc_id"], "left")
            .withColumn("outliers", array_compact(array(*violations)))
            .withColumn("kept", ~col("base_failed") & (size("outliers") == 0))
            .select("doc_id", *BASE_COUNTS, "base_failed", "kept", "outliers")
        )

    def fences(self, counts: DataFrame) -> DataFrame:
        """Compute each signal's `low` and `high` per `group`, from `text_counts` output with `lang` and `source`."""
        sketches = [
            percentile_approx(_ratio(s), [0.25, 0.75], self.accuracy).alias(n)
            for n, s in SIGNALS.items()
        ]
        rollup_df = counts.rollup("lang", "source").agg(
            grouping_id().alias("level"),
            F.count("*").alias("size"),
            struct(*sketches).alias("quartiles"),
        )
        rollup_df = materialize(rollup_df, "quality-quartiles")
        reliable_quartiles = when(col("size") >= self.min_group_size, col("quartiles"))
        language_key = struct("lang").alias("language")
        group_key = struct("lang", "source").alias("group")
        group_stats = rollup_df.filter("level = 0").select(
            group_key, language_key, reliable_quartiles.alias("own")
        )
        language_stats = rollup_df.filter("level = 1").select(
            language_key, reliable_quartiles.alias("shared")
        )
        global_quartiles = rollup_df.filter("level = 3").select("quartiles").scalar()
        quartiles_df = lookup_join(group_stats, language_stats, ["language"], ["group"])
        quartiles_df = quartiles_df.select(
            "group", coalesce("own", "shared", global_quartiles).alias("quartiles")
        )

        def compute_bounds(name: str, signal: Signal) -> Column:
            q1 = col("quartiles")[name][0]
            q3 = col("quartiles")[name][1]
            margin = self.reach * greatest(q3 - q1, lit(signal.least_spread))
            low = q1 - margin if signal.has_lower_fence else lit(0.0)
            return struct(low.alias("low"), (q3 + margin).alias("high")).alias(name)

        return quartiles_df.select(
            "group", *(compute_bounds(name, signal) for name, signal in SIGNALS.items())
        )
