"""Jobs that run each corpus operator on the full tables in a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, crc32, sha1, sha2, size

from castgauge.llm.decontamination import BenchmarkMatcher
from castgauge.llm.extraction import extract_main_text, fit_extractor
from castgauge.llm.language import fit_language_model, identify_languages
from castgauge.llm.near_duplicates import NearDuplicateDetector
from castgauge.llm.packing import packing_layout
from castgauge.llm.quality_model import fit_quality_model, score_quality
from castgauge.llm.quality_rules import QualityRules
from castgauge.llm.tables import read_corpus_table
from castgauge.llm.token_files import read_token_files, write_token_files
from castgauge.llm.tokens import resolve_tokenizer_path
from castgauge.llm.toxicity import fit_toxicity, score_toxicity
from castgauge.llm.warc import read_warc, write_warc
from castgauge.sources.storage import Output


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document hashes to the given holdout fold. Always false for a null `doc_id`."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with an ordinal regression model trained on `labels.toxic`."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(
        documents, fit_toxicity(documents, read_corpus_table(spark, data_dir, "labels"))
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text. `held_out` flags the 25% reserved for evaluation."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def sequence_layout(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the `packing_layout` for sequences of 4096 word-level BPE tokens, with end-of-document id 1."""
    layout = packing_layout(
        documents,
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        end_id=1,
        capacity=4096,
    )
    return layout.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into as few 4096-token sequences as possible and return each piece's position."""
    return sequence_layout(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def token_file_digests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as compressed byte-level BPE ids, then read them back and checksum each document.

    Output is written to `tokens/`. The end-of-document id is 0.
    """
    output_path = Output(spark, output_dir, "token_file_digests").path("tokens")
    documents = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        documents,
        output_path,
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
        end_id=0,
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, with a count and hash of the matching items."""
    matcher = BenchmarkMatcher(read_corpus_table(spark, data_dir, "benchmark"))
    return matcher.report(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def warc_digests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC with deduplicated payloads, then read them back and return each record's digest.

    Output is written to `warc/`.
    """
    output_path = Output(spark, output_dir, "warc_digests").path("warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), output_path)
    digest = coalesce(sha1("payload"), "stated_digest").alias("payload_digest")
    return read_warc(spark, output_path).select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document the minimum id in its cluster of exact and near duplicates."""
    return NearDuplicateDetector().classes(
        read_corpus_table(spark, data_dir, "documents")
    )


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality rules on each document, using thresholds specific to its language and source."""
    results = QualityRules().judge(read_corpus_table(spark, data_dir, "documents"))
    return results.withColumn("outliers", array_join("outliers", ","))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each web page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_extractor(pages))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents with a model trained on `labels.quality`. `held_out` flags the 20% reserved for evaluation."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    model = fit_quality_model(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_quality(documents, model, threshold=0.3)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
