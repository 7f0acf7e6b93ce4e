"""A compressed binary format for tokenized corpora.

A directory contains a block index and the files `tokens-000000.bin`, `tokens-000001.bin` and so on, which together
store all documents in ascending `doc_id` order. Each file is a sequence of blocks that can be verified and decoded
independently. Documents never span blocks. Block layout, little-endian:

    4 bytes   CGT1
    uint32    CRC-32 of the rest of the block
    uint32    size of the document table in bytes
    uint32    size of the encoded token ids in bytes
    ...       the document table, columnar and zlib-compressed: int64 id, uint32 length and null-id flag
    ...       the token ids of all documents in the block, encoded by `range_coder`
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from castgauge.llm.batches import (
    arrow_schema,
    to_binary_array,
    counts_to_offsets,
    readable,
    rebatch_by_bytes,
)
from castgauge.llm.range_coder import decode_ids, encode_ids
from castgauge.llm.tokens import broadcast_encoder
from castgauge.session import get_parallelism
from castgauge.sources.storage import qualify_path, write_parquet
from castgauge.sources.tables import table_path
from castgauge.sources.task_files import new_file, open_file, require_empty_folder

MAGIC = b"CGT1"
_SIZES_FORMAT = "<II"
_TABLE_BYTES_PER_DOCUMENT = 8 + 4 + 1

_INDEX_SCHEMA = "file string, position long, n_bytes long, first_doc_id long, last_doc_id long, start_in_file long, n_tokens long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


class CorruptBlockError(ValueError):
    """Raised when a token file block fails checksum validation."""


def _checksum_header(body: bytes) -> bytes:
    return MAGIC + struct.pack("<I", zlib.crc32(body))


def encode_block(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
) -> bytes:
    """Serialize documents into a block. `offsets` marks the document boundaries in `token_ids`."""
    columns = [
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        np.diff(offsets).astype("<u4"),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
    ]
    table = zlib.compress(b"".join(column.tobytes() for column in columns))
    encoded_ids = encode_ids(token_ids)
    body = (
        struct.pack(_SIZES_FORMAT, len(table), len(encoded_ids)) + table + encoded_ids
    )
    return _checksum_header(body) + body


def decode_block(
    block: bytes, origin: str = "The block"
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Verify a block's checksum and return the document ids, token ids and offsets passed to `encode_block`."""
    body = block[len(_checksum_header(b"")) :]
    if not body or not block.startswith(_checksum_header(body)):
        raise CorruptBlockError(f"{origin} fails its checksum")
    table_start = struct.calcsize(_SIZES_FORMAT)
    table_end = table_start + struct.unpack_from(_SIZES_FORMAT, body)[0]
    table = zlib.decompress(body[table_start:table_end])
    n_docs = len(table) // _TABLE_BYTES_PER_DOCUMENT
    doc_ids = pa.array(
        np.frombuffer(table, "<i8", n_docs),
        mask=np.frombuffer(table, bool, n_docs, 12 * n_docs),
    )
    return (
        doc_ids,
        decode_ids(body[table_end:]),
        counts_to_offsets(np.frombuffer(table, "<u4", n_docs, 8 * n_docs)),
    )


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    block_text_bytes: int = 8 << 20,
    special_as_text: bool = False,
) -> DataFrame:
    """Tokenize documents, append `end_id` to each, write them to a new directory and return the block index.

    Writes one file per non-empty shuffle partition. Rows are not deduplicated: duplicate ids are ordered by text, and
    null ids sort first. A null or empty text is encoded as just `end_id`. Empty input produces a directory with an
    empty index.
    """
    output_dir = require_empty_folder(documents.sparkSession, output_dir)
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_path, special_as_text)
    schema = arrow_schema(_INDEX_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_batches = rebatch_by_bytes(batches, "text", block_text_bytes)
        first_batch = next(block_batches, None)
        if first_batch is None:
            return
        file_name = f"tokens-{TaskContext.get().partitionId():06d}.bin"
        index_rows = []
        byte_offset = token_offset = 0
        with new_file(output_dir, file_name) as stream:
            for batch in chain([first_batch], block_batches):
                token_ids, offsets = encoder.get().encode(batch["text"], end_id)
                n_bytes = stream.write(
                    encode_block(batch["doc_id"], token_ids, offsets)
                )
                doc_id_range = batch["doc_id"].take([0, len(batch) - 1]).to_pylist()
                index_rows.append(
                    (
                        file_name,
                        byte_offset,
                        n_bytes,
                        *doc_id_range,
                        token_offset,
                        len(token_ids),
                    )
                )
                byte_offset += n_bytes
                token_offset += len(token_ids)
        yield pa.record_batch(list(zip(*index_rows)), schema=schema)

    texts = documents.select("doc_id", readable("text"))
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    return write_parquet(
        sorted_texts.mapInArrow(write_partition, _INDEX_SCHEMA),
        table_path(output_dir, "index"),
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read token files into one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` holds little-endian uint32 values. Blocks are distributed across tasks regardless of their source file, and a
    corrupt block fails the read.
    """
    input_dir = qualify_path(spark, input_dir)
    index = spark.read.parquet(table_path(input_dir, "index"))
    # An unpartitioned window is safe here: there is only one row per file, i.e. per writer task.
    file_offset = F.sum("n_tokens").over(Window.orderBy(length("file"), "file")) - col(
        "n_tokens"
    )
    files = (
        index.groupBy("file")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .select("file", file_offset.alias("earlier"))
    )
    start = (col("earlier") + col("start_in_file")).alias("start")
    blocks = index.join(files, "file").select("file", "position", "n_bytes", start)
    schema = arrow_schema(_DOCUMENT_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{input_dir}/{block['file']}") as file:
                data = file.read_at(block["n_bytes"], block["position"])
            doc_ids, token_ids, offsets = decode_block(
                data, f"The block at byte {block['position']} of {block['file']}"
            )
            columns = [
                doc_ids,
                block["start"] + offsets[:-1],
                np.diff(offsets),
                to_binary_array(token_ids, offsets),
            ]
            yield pa.record_batch(columns, schema=schema)

    return blocks.repartition(get_parallelism(spark)).mapInArrow(
        read_partition, _DOCUMENT_SCHEMA
    )
