"""Detect benchmark questions and answers in documents with an Aho-Corasick automaton.

Texts are tokenised into words: runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window
is a word n-gram of a benchmark text, or the whole text if it is shorter. One automaton holds all windows, each document
is scanned once, and the matches are mapped back to offsets in the original text.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    greatest,
    length,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    try_element_at,
    unhex,
    when,
    xxhash64,
)

from castgauge.llm.batches import WorkerSingleton, map_texts, readable, to_struct_array
from castgauge.llm.words import CHARACTER_STARTS, TokenizedTexts, byte_class_mask
from castgauge.operators.joins import lookup_join
from castgauge.sources.storage import materialize

_SPAN_TYPE = "struct<first_word: long, end_word: long, start: long, end: long>"
_MATCH_SCHEMA = f"n_words long, spans array<{_SPAN_TYPE}>, item_ids array<string>"


def _normalise_words(words: TokenizedTexts) -> tuple[str, np.ndarray]:
    """Return the space-delimited words, with one character per byte, and the offset of the space before each word."""
    spaced_bytes, offsets = words.spaced()
    return " " + spaced_bytes.tobytes().decode("latin-1"), offsets


class _Matcher:
    """An Aho-Corasick matcher built from a table of `item_id` and `text`."""

    def __init__(self, items: pa.Table, window: int):
        words = TokenizedTexts(pc.ascii_lower(items["text"].combine_chunks()))
        text, offsets = _normalise_words(words)
        item_ids_by_pattern = defaultdict(set)
        for item_id, (first_word, end_word) in zip(
            items["item_id"].to_pylist(), pairwise(words.bounds)
        ):
            width = min(window, end_word - first_word)
            for start in range(
                first_word, end_word - width + 1 if width else first_word
            ):
                item_ids_by_pattern[
                    text[offsets[start] : offsets[start + width] + 1]
                ].add(item_id)
        self._owners = [item_ids - {None} for item_ids in item_ids_by_pattern.values()]
        self._widths = np.array(
            [pattern.count(" ") - 1 for pattern in item_ids_by_pattern], np.int64
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern_id, pattern in enumerate(item_ids_by_pattern):
            self._automaton.add_word(pattern, pattern_id)
        self._automaton.make_automaton()

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the word count, matched spans and matched item IDs for each text."""
        words = TokenizedTexts(pc.ascii_lower(texts))
        text, offsets = _normalise_words(words)
        matches = self._automaton.iter(text) if self._owners else ()
        end_offsets, pattern_ids = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        ends = np.searchsorted(offsets, end_offsets)
        starts = ends - self._widths[pattern_ids]
        rows = np.searchsorted(words.bounds, starts, "right") - 1
        within_row = ends <= words.bounds[rows + 1]

        item_ids = [set() for _ in range(len(texts))]
        for row, pattern_id in np.unique(
            [rows[within_row], pattern_ids[within_row]], axis=1
        ).T.tolist():
            item_ids[row] |= self._owners[pattern_id]
        return to_struct_array(
            n_words=words.counts,
            spans=_build_spans(words, starts[within_row], ends[within_row]),
            item_ids=pa.array(map(sorted, item_ids), pa.list_(pa.string())),
        )


def _build_spans(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Merge each text's overlapping matches into spans, with word and character offsets into the original text."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_disjoint = starts[1:] >= ends[:-1]
    starts = np.append(starts[:1], starts[1:][is_disjoint])
    ends = np.append(ends[:-1][is_disjoint], ends[-1:])
    rows = np.searchsorted(words.bounds, starts, "right") - 1
    continuation_offsets = np.flatnonzero(
        ~byte_class_mask(words.data, CHARACTER_STARTS)
    )

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    text_starts = to_char_offsets(words.offsets[rows])
    spans = to_struct_array(
        first_word=starts - words.bounds[rows],
        end_word=ends - words.bounds[rows],
        start=to_char_offsets(words.starts[starts]) - text_starts,
        end=to_char_offsets(words.ends[ends - 1]) - text_starts,
    )
    return pa.ListArray.from_arrays(np.searchsorted(starts, words.bounds), spans)


def _text_digest() -> Column:
    return unhex(sha2(readable("text"), 256)).alias("digest")


def _merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that overlap."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = last.withField(
            "end_word", greatest(last["end_word"], span["end_word"])
        )
        extended = extended.withField("end", greatest(last["end"], span["end"]))
        merged = array_append(F.slice(acc, 1, size(acc) - 1), extended)
        return when(span["first_word"] < last["end_word"], merged).otherwise(
            array_append(acc, span)
        )

    return aggregate(
        sort_array(spans), array().cast(f"array<{_SPAN_TYPE}>"), merge_span
    )


class BenchmarkMatcher:
    """Matches documents against a benchmark with an `item_id` column and one or more text columns.

    Null texts are treated as empty, items with a null ID are matched but omitted from `item_ids`, and duplicate items
    count once. The benchmark's size is computed eagerly. Up to `max_automaton_chars`, it is broadcast as one automaton,
    which uses about 500 bytes per character on each worker. Larger benchmarks are split into shards of about that size
    and matched in one pass per shard, with the same result. Each pass materializes only its matches, not the texts.
    """

    def __init__(
        self,
        benchmark: DataFrame,
        text_columns: Sequence[str] = ("text",),
        window: int = 13,
        min_hit_percent: int = 5,
        max_automaton_chars: int = 1_000_000,
    ):
        item_id = col("item_id").cast("string").alias("item_id")
        self._items = benchmark.select(
            item_id, explode(array(*map(readable, text_columns))).alias("text")
        )
        self._window = window
        self._min_hit_percent = min_hit_percent
        self._parts = max(
            1,
            -(
                -(self._items.agg(F.sum(length("text"))).first()[0] or 0)
                // max_automaton_chars
            ),
        )

    def report(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_words`, `n_hit`, `contaminated`, sorted `item_ids` and `spans` for every row.

        A word is a hit if it lies in a matched window. A text is contaminated if it has at least one hit and at least
        `min_hit_percent` of its words are hits. Spans are zero-based and half-open: [`first_word`, `end_word`) in
        words and [`start`, `end`) in characters of the original text. Null texts are treated as empty.
        """
        return (
            self._scan(documents.select("doc_id", "text"))
            .select("row.doc_id", "*")
            .drop("row")
        )

    def drop_contaminated(self, documents: DataFrame) -> DataFrame:
        """Filter out contaminated rows, preserving all input columns."""
        return self._scan(documents).filter(~col("contaminated")).select("row.*")

    def _findings(self, text: Column, shard: int) -> Column:
        items = (
            self._items.filter(pmod(xxhash64("text"), lit(self._parts)) == shard)
            .distinct()
            .toArrow()
        )
        matcher = WorkerSingleton(
            self._items.sparkSession, _Matcher, items, self._window
        )
        return map_texts(text, lambda texts: matcher.get().scan(texts), _MATCH_SCHEMA)

    def _further_findings(self, documents: DataFrame) -> DataFrame:
        """Match all shards after the first, returning each matched text's `digest` with its matches in `found`."""
        shard_matches = []
        # Run a separate pass per shard so that a task does not hold all automata in memory at once.
        for shard in range(1, self._parts):
            scanned = documents.select(
                _text_digest(), self._findings(col("text"), shard).alias("found")
            )
            deduplicated = scanned.filter(size("found.spans") > 0).dropDuplicates(
                ["digest"]
            )
            shard_matches.append(materialize(deduplicated, "benchmark-matches"))
        matches = (
            reduce(DataFrame.union, shard_matches)
            .groupBy("digest")
            .agg(collect_list("found").alias("found"))
        )
        return materialize(matches, "benchmark-matches")

    def _scan(self, documents: DataFrame) -> DataFrame:
        rows = documents.select(struct("*").alias("row"), "doc_id", _text_digest())
        matches = array(self._findings(col("row.text"), 0))
        if self._parts > 1:
            rows = lookup_join(
                rows, self._further_findings(documents), ["digest"], ["doc_id"], "left"
            )
            matches = concat(matches, coalesce("found", array()))
        scanned = rows.select("row", matches.alias("found"))
        n_hit = aggregate(
            "spans",
            lit(0).cast("long"),
            lambda n, span: n + span["end_word"] - span["first_word"],
        )
        is_contaminated = (col("n_hit") > 0) & (
            100 * col("n_hit") >= self._min_hit_percent * col("n_words")
        )
        return (
            scanned.select(
                "row",
                col("found")[0]["n_words"].alias("n_words"),
                sort_array(array_distinct(flatten("found.item_ids"))).alias("item_ids"),
                _merge_spans(flatten("found.spans")).alias("spans"),
            )
            .withColumn("n_hit", n_hit)
            .select(
                "row",
                "n_words",
                "n_hit",
                is_contaminated.alias("contaminated"),
                "item_ids",
                "spans",
            )
        )
