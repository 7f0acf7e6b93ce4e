"""Near-duplicate clustering by weighted Jaccard similarity of word shingles, using BagMinHash.

1. Texts with identical shingle bags are exact duplicates. Only the one with the lowest id enters the next stage.
2. Texts whose signatures match in an LSH band share a bucket, whose lowest id is its pivot. A pivot's buckets form its
   neighbourhood, so every candidate pair is in some neighbourhood and pairs are never materialized as rows.
3. Each neighbourhood is split into bounded-size blocks. A task computes exact similarities for one block plus the pivot
   and returns a spanning forest. Nearly all neighbourhoods fit in one block and need no further work.
4. In multi-block neighbourhoods, texts already in the largest cluster need not be compared with each other. Blocks of
   the remaining texts are verified against all blocks, so no candidate is skipped and the cost of a large group of
   similar texts is linear in its size.
5. The clusters are the connected components of all verified edges.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from castgauge.functions.names import column
from castgauge.llm.bag_minhash import (
    Bags,
    band_keys,
    shingle_bags,
    compute_signatures,
    weighted_jaccard,
)
from castgauge.llm.batches import (
    SLICE_BYTES,
    map_texts,
    readable,
    rebatch_by_bytes,
    to_struct_array,
)
from castgauge.llm.components import connected_components
from castgauge.operators.joins import broadcast_if_small, lookup_join
from castgauge.session import get_parallelism
from castgauge.sources.storage import materialize

_TILE_KEY = ["pivot", "tile_row", "tile_column"]
# Loads are integers so that their sums, and therefore block assignments, are deterministic across task retries.
_BLOCK_CAPACITY = 1_000_000


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Clusters texts whose bags of word shingles have a weighted Jaccard similarity of at least `threshold`.

    Case and ASCII punctuation are ignored, and a text shorter than `shingle_words` is a single shingle. A text without
    words matches only identical texts, and null is treated as empty. Rows that share a `doc_id` are one document, which
    can match through any of its texts. Rows with a null id are never compared.

    With the default bands, the false negative rate is 1 in 17,000 at the threshold and under 1 in ten billion at 0.9.
    There are no false positives. Blocks are limited to roughly `block_shingles` shingles and `block_texts` texts.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6
    block_shingles: int = 500_000
    block_texts: int = 800

    def classes(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `class_id` (the cluster's lowest id) and `is_duplicate` (the two differ) for every row."""
        sketches = self._sketches(documents)
        roots = self._roots(documents, sketches).withColumnRenamed("node", "doc_id")
        assignments = sketches.select("doc_id").join(
            broadcast_if_small(roots), "doc_id", "left"
        )
        class_id = coalesce("root", "doc_id").alias("class_id")
        return assignments.select(
            "doc_id", class_id, col("root").isNotNull().alias("is_duplicate")
        )

    def keep_one(self, documents: DataFrame) -> DataFrame:
        """Deduplicate to the lowest-id row of each cluster, preserving all columns. Rows with a null id are kept."""
        sketches = self._sketches(documents)
        duplicates = self._roots(documents, sketches).select(
            col("node").alias("doc_id")
        )
        deduplicated = documents.join(
            broadcast_if_small(duplicates), "doc_id", "left_anti"
        )
        id_counts = sketches.dropna(subset="doc_id").groupBy("doc_id").count()
        repeated_ids = materialize(
            id_counts.filter(col("count") > 1).select("doc_id"), "repeated-ids"
        )
        if not repeated_ids.isEmpty():
            rows = deduplicated.join(repeated_ids, "doc_id", "left_semi").select(
                "doc_id", struct("*").alias("row")
            )
            first_per_id = (
                rows.groupBy("doc_id")
                .agg(min_by("row", to_json("row")).alias("row"))
                .select("row.*")
            )
            deduplicated = deduplicated.join(repeated_ids, "doc_id", "left_anti").union(
                first_per_id
            )
        return deduplicated.select(*map(column, documents.columns))

    def _sketches(self, documents: DataFrame) -> DataFrame:
        def compute_sketches(texts: pa.Array) -> pa.Array:
            bags = shingle_bags(texts, self.shingle_words)
            keys = band_keys(
                compute_signatures(bags, self.bands * self.band_rows), self.bands
            )
            return to_struct_array(
                fingerprint=pa.array(_fingerprints(texts, bags), pa.binary()),
                n_shingles=bags.totals(),
                keys=pa.FixedSizeListArray.from_arrays(keys.ravel(), self.bands),
            )

        sketch = map_texts(
            "text",
            compute_sketches,
            "fingerprint binary, n_shingles long, keys array<long>",
        ).alias("sketch")
        return materialize(
            documents.select("doc_id", sketch).select("doc_id", "sketch.*"), "sketches"
        )

    def _roots(self, documents: DataFrame, sketches: DataFrame) -> DataFrame:
        """Return `node` and `root` for each document that is not the lowest id in its cluster."""
        with_ids = sketches.dropna(subset="doc_id")
        canonical = with_ids.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"),
            F.max("doc_id").alias("highest"),
            first("n_shingles").alias("n_shingles"),
            first("keys").alias("keys"),
        )
        canonical = materialize(canonical, "originals")
        duplicated = canonical.filter(col("highest") > col("doc_id")).selectExpr(
            "fingerprint", "doc_id AS root"
        )
        exact_edges = lookup_join(
            with_ids.selectExpr("fingerprint", "doc_id AS node"),
            duplicated,
            ["fingerprint"],
            ["node"],
        )
        exact_edges = exact_edges.filter(col("node") != col("root")).select(
            "node", "root"
        )

        members = self._neighbourhoods(canonical)
        candidate_ids = members.select(
            explode(array("pivot", "doc_id")).alias("doc_id")
        ).distinct()
        candidate_ids = broadcast_if_small(materialize(candidate_ids, "candidate-ids"))
        texts = (
            documents.select("doc_id", readable("text"))
            .join(candidate_ids, "doc_id", "left_semi")
            .distinct()
        )
        texts = materialize(texts, "candidate-texts")

        hot_pivots = members.groupBy("pivot").agg(
            _block_count(F.sum("load")).alias("n_blocks")
        )
        hot_pivots = materialize(
            hot_pivots.filter(col("n_blocks") > 1), "crowded-pivots"
        )
        roots = connected_components(
            exact_edges.union(
                self._verified_links(_build_pivot_tiles(members, hot_pivots), texts)
            )
        )
        if hot_pivots.isEmpty():
            return roots
        remaining_edges = self._verified_links(
            _build_remaining_tiles(members, hot_pivots, roots), texts
        )
        return connected_components(roots.union(remaining_edges))

    def _neighbourhoods(self, canonical: DataFrame) -> DataFrame:
        """Return `pivot`, each other `doc_id` in its buckets, and `load`: the block capacity that document uses."""
        block_fraction = greatest(
            col("n_shingles") / self.block_shingles, lit(1 / self.block_texts)
        )
        load = ceil(least(block_fraction, lit(1.0)) * _BLOCK_CAPACITY)
        entries = canonical.select(
            "doc_id", load.alias("load"), explode("keys").alias("key")
        )
        buckets = entries.groupBy("key").agg(
            F.min("doc_id").alias("pivot"), F.max("doc_id").alias("highest")
        )
        pivots = materialize(
            buckets.filter(col("highest") > col("pivot")).drop("highest"), "pivots"
        )
        # Both join sides are plain scans, so AQE can split the skewed partition of a hot bucket.
        joined = entries.join(pivots.hint("merge"), "key").filter(
            col("doc_id") != col("pivot")
        )
        return materialize(
            joined.groupBy("pivot", "doc_id").agg(F.max("load").alias("load")),
            "neighbourhoods",
        )

    def _verified_links(self, tiles: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the edges of a spanning forest over the similar texts in each tile."""

        def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, bounds in _rebatch_by_tile(batches):
                bags = shingle_bags(batch["text"], self.shingle_words)
                ids = batch["doc_id"].to_numpy()
                roots = np.empty_like(ids)
                for start, end in pairwise(bounds):
                    span = slice(bags.offsets[start], bags.offsets[end])
                    tile = Bags(
                        bags.elements[span],
                        bags.weights[span],
                        bags.offsets[start : end + 1] - span.start,
                    )
                    roots[start:end] = ids[
                        start
                        + _component_roots(weighted_jaccard(tile) >= self.threshold)
                    ]
                yield pa.record_batch({"node": ids, "root": roots}).filter(ids != roots)

        rows = tiles.join(texts, "doc_id").repartition(
            get_parallelism(tiles.sparkSession), *_TILE_KEY
        )
        return rows.sortWithinPartitions(*_TILE_KEY, "doc_id").mapInArrow(
            verify, "node long, root long"
        )


def _fingerprints(texts: pa.Array, bags: Bags) -> list[bytes]:
    """Return a 128-bit hash of each bag, or of the raw text if its bag is empty."""
    entries = np.column_stack([bags.elements, bags.weights.astype(np.uint64)])
    contents = (
        entries[start:end] if end > start else text.as_py().encode()
        for text, (start, end) in zip(texts, pairwise(bags.offsets))
    )
    return [hashlib.blake2b(content, digest_size=16).digest() for content in contents]


def _block_count(load: Column) -> Column:
    return ceil(load / _BLOCK_CAPACITY)


def _block_index(n_blocks: Column) -> Column:
    return pmod(xxhash64("pivot", "doc_id"), n_blocks)


def _build_pivot_tiles(members: DataFrame, hot_pivots: DataFrame) -> DataFrame:
    """Build one tile per neighbourhood block, containing the block's members and the pivot."""
    with_counts = lookup_join(members, hot_pivots, ["pivot"], ["doc_id"], "left")
    blocks = with_counts.select(
        "pivot", _block_index(coalesce("n_blocks", lit(1))).alias("tile_row"), "doc_id"
    )
    pivots = (
        blocks.select("pivot", "tile_row").distinct().withColumn("doc_id", col("pivot"))
    )
    return blocks.union(pivots).withColumn("tile_column", col("tile_row"))


def _build_remaining_tiles(
    members: DataFrame, hot_pivots: DataFrame, roots: DataFrame
) -> DataFrame:
    """Build tiles comparing each text outside the largest cluster with all others in its multi-block neighbourhood.

    Those texts fill the first `n_outside` blocks. Tile (r, c) contains blocks r and c, for r <= c and r < n_outside.
    """
    hot_members = members.join(broadcast_if_small(hot_pivots), "pivot", "left_semi")
    hot_members = hot_members.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    hot_members = materialize(
        hot_members.withColumn("root", coalesce("root", "doc_id")),
        "crowded-neighbourhoods",
    )
    cluster_loads = hot_members.groupBy("pivot", "root").agg(
        F.sum("load").alias("load")
    )
    sizes = cluster_loads.groupBy("pivot").agg(
        max_by("root", struct("load", "root")).alias("largest"),
        _block_count(F.max("load")).alias("n_inside"),
        _block_count(F.sum("load") - F.max("load")).alias("n_outside"),
    )
    is_outside = col("root") != col("largest")
    n_outside = col("n_outside")
    n_inside = col("n_inside")
    block = when(is_outside, _block_index(n_outside)).otherwise(
        n_outside + _block_index(n_inside)
    )
    last_partner = when(is_outside, n_outside + n_inside).otherwise(n_outside) - 1
    return (
        lookup_join(
            hot_members,
            materialize(sizes.filter(n_outside > 0), "block-counts"),
            ["pivot"],
            ["doc_id"],
        )
        .select(
            "pivot",
            "doc_id",
            block.alias("own"),
            explode(sequence(lit(0), last_partner)).alias("partner"),
        )
        .selectExpr(
            "pivot",
            "least(own, partner) AS tile_row",
            "greatest(own, partner) AS tile_column",
            "doc_id",
        )
    )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Yield batches aligned to tile boundaries, each with its tile offsets. The input must be sorted by tile."""
    pending = []
    for batch in rebatch_by_bytes(batches, "text", SLICE_BYTES):
        batch = pa.concat_batches([*pending, batch])
        keys = np.column_stack([batch[name].to_numpy() for name in _TILE_KEY])
        starts = [
            0,
            *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(),
        ]
        if starts[-1]:
            yield batch[: starts[-1]], starts
        pending = [batch[starts[-1] :]]
    for batch in pending:
        yield batch, [0, len(batch)]


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's component, given a symmetric adjacency matrix with a True diagonal."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
