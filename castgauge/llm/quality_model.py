"""An interpretable quality classifier: an additive model over topic-independent text statistics."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from castgauge.llm.additive_model import AdditiveModel, fit_additive_model
from castgauge.llm.batches import map_texts, segment_sums
from castgauge.llm.training import sample_labelled_texts
from castgauge.llm.words import (
    NON_SPACE,
    TokenizedTexts,
    byte_class,
    byte_class_mask,
    value_counts_by_segment,
)

_FEATURE_BYTE_CLASSES = {
    "upper_case": byte_class(rb"[A-Z]"),
    "digits": byte_class(rb"[0-9]"),
    "sentence_marks": byte_class(rb"[.,;:?]"),
    "symbols": byte_class(rb"[!#$%&*+/<=>@\[\\\]^_{|}~]"),
    "beyond_ascii": byte_class(rb"[\x80-\xff]"),
}
_NON_NEWLINE = byte_class(rb"[^\n]")

FEATURES = (
    "log_words",
    "word_length",
    "short_words",
    "long_words",
    "distinct_words",
    "word_concentration",
    "doubled_words",
    "repeated_triples",
    "log_words_per_line",
    "repeated_lines",
    *_FEATURE_BYTE_CLASSES,
)


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of `FEATURES` per non-null text. Ratios with a zero denominator are 0."""
    words = TokenizedTexts(texts, NON_SPACE)
    lines = TokenizedTexts(texts, _NON_NEWLINE)
    n_words = np.maximum(words.counts, 1)
    n_lines = np.maximum(lines.counts, 1)
    hashes = words.hashes()
    _, word_freqs, vocab_bounds = value_counts_by_segment(hashes, words.bounds)
    _, trigram_freqs, trigram_bounds = value_counts_by_segment(*words.shingles(3))
    repeats_previous = np.concatenate([[False], hashes[1:] == hashes[:-1], [False]])
    repeats_previous[words.bounds] = False
    features = {
        "log_words": np.log1p(words.counts),
        "word_length": segment_sums(words.lengths, words.bounds) / n_words,
        "short_words": segment_sums(words.lengths <= 3, words.bounds) / n_words,
        "long_words": segment_sums(words.lengths >= 16, words.bounds) / n_words,
        "distinct_words": np.diff(vocab_bounds) / n_words,
        "word_concentration": segment_sums(word_freqs * (word_freqs - 1), vocab_bounds)
        / n_words**2,
        "doubled_words": segment_sums(repeats_previous, words.bounds) / n_words,
        "repeated_triples": segment_sums(trigram_freqs - 1, trigram_bounds) / n_words,
        "log_words_per_line": np.log1p(words.counts / n_lines),
        "repeated_lines": (
            lines.counts
            - np.diff(value_counts_by_segment(lines.hashes(), lines.bounds)[2])
        )
        / n_lines,
    }
    for name, table in _FEATURE_BYTE_CLASSES.items():
        byte_counts = np.diff(
            np.searchsorted(
                np.flatnonzero(byte_class_mask(words.data, table)), words.offsets
            )
        )
        features[name] = byte_counts / np.diff(words.offsets)
    return np.column_stack([features[name] for name in FEATURES])


@dataclass(frozen=True)
class QualityModel:
    """An additive model over `FEATURES`."""

    model: AdditiveModel

    def score(self, text: Column | str) -> Column:
        """Return the predicted probability of label 1 for the full text. Null is treated as empty."""
        return map_texts(
            text,
            lambda texts: pa.array(self.model.predict(text_features(texts))),
            "double",
        )

    def importances(self) -> dict[str, float]:
        """Return the log-odds range of each feature or pairwise interaction, in descending order."""
        ranges = {
            " x ".join(FEATURES[f] for f in term.features): np.ptp(term.table).item()
            for term in self.model.terms
        }
        return dict(sorted(ranges.items(), key=lambda item: -item[1]))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_training_rows: int = 100_000,
) -> QualityModel:
    """Fit a model on at most `max_training_rows` labelled documents, computing features on the executors.

    `labels` must have `doc_id` and a 0/1 `label_col`. Null labels are ignored, and duplicate documents count once.
    With no labels, every text scores 0.5.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.FixedSizeListArray.from_arrays(
            text_features(texts).ravel(), len(FEATURES)
        )

    sample = (
        sample_labelled_texts(documents, labels, label_col, max_training_rows)
        .select(
            "doc_id",
            "label",
            map_texts("text", extract_features, "array<double>").alias("features"),
        )
        .groupBy("doc_id", "label")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return QualityModel(
        fit_additive_model(
            np.asfortranarray(feature_matrix), sample["label"].to_numpy() > 0
        )
    )


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if score >= threshold, else 0) per row, including duplicates."""
    scored = documents.select("doc_id", model.score("text").alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
