"""Pack documents into as few training sequences as possible, splitting only those that exceed the sequence capacity.

A single plan is computed for the whole corpus from its histogram of piece lengths (see `bin_packing`). The plan lists
the slots for each length, and the piece with rank r among those of its length is assigned the r-th slot. Only the
histogram, with at most one row per length, is collected to the driver.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from castgauge.llm.batches import (
    arrow_schema,
    to_binary_array,
    concat_ranges,
    readable,
    rebatch_by_bytes,
)
from castgauge.llm.bin_packing import Bins, pack_histogram
from castgauge.llm.tokens import BYTES_PER_BATCH, broadcast_encoder
from castgauge.sources.storage import materialize

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_SCHEMA = "length long, first_rank long, end_rank long, copies long, first_sequence long, first_offset long"


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int,
    special_as_text: bool = False,
) -> DataFrame:
    """Tokenize each document, append `end_id` and split into pieces of `capacity` tokens; the last may be shorter.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and `ids` (little-endian
    uint32). Every row is treated as a document, including duplicates. A null or empty text yields only `end_id`.
    """
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_path, special_as_text)
    schema = arrow_schema(_PIECE_SCHEMA)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", BYTES_PER_BATCH):
            ids, offsets = encoder.get().encode(batch["text"], end_id)
            n_pieces = -(-np.diff(offsets) // capacity)
            row = np.repeat(np.arange(len(batch)), n_pieces)
            piece = concat_ranges(0, n_pieces)
            bounds = np.append(offsets[row] + piece * capacity, len(ids))
            columns = [
                batch["doc_id"].take(row),
                piece,
                piece * capacity,
                np.diff(bounds),
                to_binary_array(ids, bounds),
            ]
            yield pa.record_batch(columns, schema=schema)

    return documents.select("doc_id", readable("text")).mapInArrow(
        tokenize_and_split, _PIECE_SCHEMA
    )


def place_pieces(
    pieces: DataFrame, capacity: int, rank_buckets: int = 256
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence, replacing any columns with those names.

    `pieces` must have `doc_id`, `piece` and `length`; other columns are preserved. Sequences are numbered from 0, have
    no gaps, and hold at most `capacity` tokens. The result is independent of partitioning. Pieces of the same length
    are salted into `rank_buckets` buckets for ranking, to avoid skew on common lengths.
    """
    materialized = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    # There are at most `capacity` valid lengths, so one extra row is enough for the planner to reject invalid input.
    histogram = dict(
        materialized.groupBy("length").count().limit(capacity + 1).collect()
    )
    plan = pa.Table.from_pylist(
        _build_placements(pack_histogram(histogram, capacity)),
        arrow_schema(_PLACEMENT_SCHEMA),
    )

    bucket = pmod(xxhash64("doc_id", "piece"), lit(rank_buckets)).alias("bucket")
    base_rank = F.sum("count").over(
        Window.partitionBy("length").orderBy("bucket")
    ) - col("count")
    base_ranks = (
        materialized.groupBy("length", bucket)
        .count()
        .select("length", "bucket", base_rank.alias("earlier"))
    )
    rank_in_bucket = (
        row_number().over(
            Window.partitionBy("length", "bucket").orderBy("row.doc_id", "row.piece")
        )
        - 1
    )
    ranked = (
        materialized.select("length", bucket, struct("*").alias("row"))
        .join(base_ranks, ["length", "bucket"])
        .select("length", "row", (col("earlier") + rank_in_bucket).alias("rank"))
    )
    slot = col("rank") - col("first_rank")
    return (
        ranked.join(broadcast(pieces.sparkSession.createDataFrame(plan)), "length")
        .filter((slot >= 0) & (col("rank") < col("end_rank")))
        .select(
            "row.*",
            (col("first_sequence") + expr("(rank - first_rank) div copies")).alias(
                "sequence_id"
            ),
            (col("first_offset") + slot % col("copies") * col("length")).alias(
                "offset"
            ),
        )
    )


def _build_placements(plan: list[Bins]) -> list[dict]:
    """Return the range of piece ranks assigned to each length in each group of sequences with the same layout."""
    placements = []
    next_rank = Counter()
    sequence = 0
    for bins in plan:
        offset = 0
        for length, copies in bins.content:
            ranks = {
                "first_rank": next_rank[length],
                "end_rank": next_rank[length] + copies * bins.count,
            }
            placements.append(
                ranks
                | dict(
                    length=length,
                    copies=copies,
                    first_sequence=sequence,
                    first_offset=offset,
                )
            )
            next_rank[length] = ranks["end_rank"]
            offset += length * copies
        sequence += bins.count
    return placements


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Concatenate placed pieces' token ids into one row per sequence: `sequence_id`, `ids`, `doc_ids` and `offsets`."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .withColumns(
            {"ids": ids, "doc_ids": col("parts.doc_id"), "offsets": col("parts.offset")}
        )
        .drop("parts")
    )


def pack_documents(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Pack documents into training sequences with the `assemble_sequences` schema. Empty input yields no rows."""
    return assemble_sequences(
        place_pieces(
            tokenize_into_pieces(documents, tokenizer_path, end_id, capacity), capacity
        )
    )


def packing_layout(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Return the piece placements of `pack_documents`, with `ids_crc32` in place of `ids` to avoid shuffling tokens."""
    pieces = tokenize_into_pieces(documents, tokenizer_path, end_id, capacity)
    return place_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )
