"""Write web pages as deduplicated WARC archives, and read WARC archives in parallel by byte range.

Besides the standard fields, records carry `Page-ID`. Revisit records add `Refers-To-Page-ID` and `Payload-Length`.
"""

import base64
import re
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, length, lit, sequence, sha1

from castgauge.llm.batches import SLICE_BYTES, arrow_schema, rebatch_by_bytes
from castgauge.llm.warc_records import WarcReader, WarcRecord, serialize_record
from castgauge.operators.joins import lookup_join
from castgauge.session import get_parallelism
from castgauge.sources.storage import materialize, write_parquet
from castgauge.sources.tables import table_path
from castgauge.sources.task_files import new_file, open_file, require_empty_folder

DAMAGED = "damaged"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

_INDEX_SCHEMA = "file string, n_records long, n_bytes long"
_RECORD_SCHEMA = (
    "path string, offset long, n_bytes long, record_type string, record_id string, url string, date string, "
    "page_id long, payload binary, payload_bytes long, stated_digest string, refers_to long, refers_to_record string"
)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a new folder and return the file index.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least `min_revisit_bytes` are deduplicated:
    the page with the largest id is stored as a response and the others as revisits of it. Duplicate rows are each
    written, and a row with a null id is always a response. Pages are only shuffled if there are very many duplicated
    payloads. Empty input produces a folder with an empty index.
    """
    folder = require_empty_folder(pages.sparkSession, folder)
    payload = coalesce(col("html"), lit("")).cast("binary").alias("payload")
    payloads = pages.select("page_id", "url", payload).withColumn(
        "digest", sha1("payload")
    )
    duplicates = (
        payloads.filter(
            (length("payload") >= min_revisit_bytes) & col("page_id").isNotNull()
        )
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.min("page_id").alias("lowest"))
        .filter(col("lowest") < col("original"))
        .drop("lowest")
    )
    records = lookup_join(
        payloads,
        materialize(duplicates, "repeated-payloads"),
        ["digest"],
        ["page_id"],
        "left",
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    run_id = uuid.uuid4()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.to_pylist()
            for batch in rebatch_by_bytes(batches, "payload", SLICE_BYTES)
        )
        first_row = next(rows, None)
        if first_row is None:
            return
        entry = {
            "file": f"pages-{TaskContext.get().partitionId():06d}.warc.gz",
            "n_records": 0,
            "n_bytes": 0,
        }
        with new_file(folder, entry["file"]) as stream:
            for page in chain([first_row], rows):
                entry["n_bytes"] += stream.write(_serialize_page(page, date, run_id))
                entry["n_records"] += 1
        yield pa.RecordBatch.from_pylist([entry])

    return write_parquet(
        records.mapInArrow(write_partition, _INDEX_SCHEMA), table_path(folder, "index")
    )


def _serialize_page(page: dict, date: str, run_id: uuid.UUID) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        """Derive the record id from the page, so a revisit can reference a response written by another task."""
        record_uuid = (
            uuid.uuid4()
            if page_id is None
            else uuid.uuid5(run_id, f"{page_id} {page['digest']}")
        )
        return f"<{record_uuid.urn}>"

    page_id = page["page_id"]
    original_id = page["original"]
    payload = page["payload"]
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['digest'])).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if page_id is None or original_id in (None, page_id):
        return serialize_record(fields, _HTTP_HEAD % len(payload) + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original_id),
        "Refers-To-Page-ID": original_id,
        "Payload-Length": len(payload),
    }
    return serialize_record(fields | revisit_fields, _HTTP_HEAD % len(payload))


def read_warc(spark: SparkSession, path: str, split_bytes: int = 64 << 20) -> DataFrame:
    """Read the `*.warc.gz` files under a path into one row per record. Each record must be its own gzip member.

    Files are divided into splits of `split_bytes` without an index, and a task reads the records starting in its split.
    `payload` is the content block without HTTP headers. For a revisit it is null, and `payload_bytes` is the size of
    the referenced payload. `stated_digest` is the payload SHA-1 declared by the record, in hex. Each corrupt byte range
    produces one row of type `damaged`, and reading resumes after it.
    """
    listing = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
        .load(path)
    )
    start = explode(sequence(lit(0), col("length") - 1, lit(split_bytes))).alias(
        "start"
    )
    splits = listing.filter(col("length") > 0).select("path", "length", start)
    schema = arrow_schema(_RECORD_SCHEMA)

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        buffered_bytes = 0
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(split["path"]) as file:
                for record in WarcReader(file).records(
                    split["start"], min(split["start"] + split_bytes, split["length"])
                ):
                    rows.append(_record_to_row(record) | {"path": split["path"]})
                    buffered_bytes += len(record.block) + 512
                    if buffered_bytes >= 4 * SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return splits.repartition(get_parallelism(spark)).mapInArrow(
        read_splits, _RECORD_SCHEMA
    )


def _record_to_row(record: WarcRecord) -> dict:
    row = {
        "offset": record.offset,
        "n_bytes": record.end - record.offset,
        "record_type": DAMAGED,
    }
    if not record.fields:
        return row
    get_field = record.fields.get
    is_revisit = get_field("warc-type") == "revisit"
    is_http = get_field("content-type", "").startswith("application/http")
    payload = record.block.partition(b"\r\n\r\n")[2] if is_http else record.block
    return row | {
        "record_type": get_field("warc-type"),
        "record_id": get_field("warc-record-id"),
        "url": get_field("warc-target-uri"),
        "date": get_field("warc-date"),
        "page_id": _parse_long(get_field("page-id", "")),
        "payload": None if is_revisit else payload,
        "payload_bytes": (
            _parse_long(get_field("payload-length", "")) if is_revisit else len(payload)
        ),
        "stated_digest": _sha1_to_hex(get_field("warc-payload-digest", "")),
        "refers_to": _parse_long(get_field("refers-to-page-id", "")),
        "refers_to_record": get_field("warc-refers-to"),
    }


def _parse_long(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch(r"-?\d{1,19}", text) and -(1 << 63) <= int(text) < 1 << 63
        else None
    )


def _sha1_to_hex(digest: str) -> str | None:
    match = re.fullmatch(r"sha1:(?:([a-z2-7]{32})|([0-9a-f]{40}))", digest.lower())
    return match and (match[2] or base64.b32decode(match[1].upper()).hex())
