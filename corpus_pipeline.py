"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. The classifiers are trained on the
labelled tables in the data directory, so their predictions don't depend on what earlier stages filtered out.
"""

from pyspark.sql import DataFrame, SparkSession

from castgauge.llm.decontamination import BenchmarkMatcher
from castgauge.llm.language import fit_language_model, filter_by_language
from castgauge.llm.near_duplicates import NearDuplicateDetector
from castgauge.llm.queries import sequence_layout
from castgauge.llm.tables import read_corpus_table
from castgauge.llm.toxicity import drop_toxic, fit_toxicity
from castgauge.sources.storage import Output


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5.

    Empty texts are kept, and nothing is dropped if there are no toxic labels.
    """
    model = fit_toxicity(
        read_corpus_table(spark, sf_dir, "documents"),
        read_corpus_table(spark, sf_dir, "labels"),
    )
    return drop_toxic(docs, model)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match no known language with a probability above 0.5.

    A document's `lang` value, null or not, is ignored and left unchanged. Without labels, all texts containing a letter
    are kept.
    """
    return filter_by_language(
        docs, fit_language_model(read_corpus_table(spark, sf_dir, "documents"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of exact and near duplicates, and deduplicate identical rows."""
    return NearDuplicateDetector().keep_one(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words match benchmark text. Texts without words are kept."""
    return BenchmarkMatcher(
        read_corpus_table(spark, sf_dir, "benchmark")
    ).drop_contaminated(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences, splitting any that are too long. Null text is treated as empty."""
    return sequence_layout(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", keep_known_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`. Each writes a Parquet table named after the stage, which the next one reads.

    The filtering stages pass all columns through unchanged, including extra ones. Empty input produces empty output.
    """
    output = Output(spark, output_dir, "corpus_pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = output.write(name, stage(spark, docs, sf_dir))
    return docs
