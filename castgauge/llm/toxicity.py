"""Toxicity grading using cumulative-link ordinal regression on sparse text features.

The model is P(grade <= k) = sigmoid(threshold[k] - weights . features), with one weight vector shared across all the
ordered thresholds. Features are square-root-scaled counts of a text's lowercased words and word stems. They are keyed
by 64-bit hashes so that collisions don't inflate the scores of long, benign texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, sqrt

from castgauge.llm.batches import (
    SLICE_BYTES,
    map_texts,
    rebatch_by_bytes,
    to_struct_array,
)
from castgauge.llm.training import sample_labelled_texts, minimise, sigmoid
from castgauge.llm.words import TokenizedTexts, value_counts_by_segment
from castgauge.session import get_parallelism
from castgauge.sources.storage import materialize

STEM_BYTES = (4, 5, 7)
_PREFILTER_BITS = 20
# Minimum effect size for feature selection, since even a tiny effect is significant for a very common word.
_MIN_ODDS_RATIO = 2
# Smoothing width that makes the lasso penalty differentiable at 0.
_ROUNDING = 0.02
_SMALL_WEIGHT = 0.1


def _extract_feature_hashes(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the hashes of all occurrences and their per-text offsets for each feature type."""
    words = TokenizedTexts(pc.utf8_lower(texts))
    stems = [words.stems(length) for length in STEM_BYTES]
    return [
        (words.hashes(), words.bounds),
        *(
            (hashes, np.searchsorted(indices, words.bounds))
            for indices, hashes in stems
        ),
    ]


def _build_sparse_matrix(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the document-term matrix in COO format (rows, columns, values), sorted by row."""
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[vocabulary >> (64 - _PREFILTER_BITS)] = True
    n_columns = max(len(vocabulary), 1)
    flat_indices = []
    for hashes, offsets in _extract_feature_hashes(texts):
        candidates = np.flatnonzero(
            prefilter[(hashes >> (64 - _PREFILTER_BITS)).view(np.int64)]
        )
        columns = np.searchsorted(vocabulary, hashes[candidates]) % n_columns
        rows = np.searchsorted(offsets, candidates, "right") - 1
        flat_indices.append(
            (rows * n_columns + columns)[vocabulary[columns] == hashes[candidates]]
        )
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    return flat_indices // n_columns, flat_indices % n_columns, np.sqrt(counts)


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters: sorted feature hashes, their weights, ascending grades and the thresholds between grades."""

    vocabulary: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def assess(self, text: Column | str, min_toxic_grade: int = 1) -> Column:
        """Score the full text and return a struct of `severity`, `grade`, `toxic_probability` and `toxic`.

        `severity` is the expected grade and `grade` is the median. A text is toxic if P(grade >= min_toxic_grade)
        exceeds 0.5. Null and empty texts have no features, so their scores depend only on the thresholds.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            rows, columns, values = _build_sparse_matrix(texts, self.vocabulary)
            linear_predictor = np.bincount(
                rows, values * self.weights[columns], len(texts)
            )
            cdf = sigmoid(self.thresholds - linear_predictor[:, None])
            probs = np.diff(cdf, axis=1, prepend=0, append=1)
            p_toxic = probs[:, self.grades >= min_toxic_grade].sum(axis=1)
            median = self.grades[(cdf < 0.5).sum(axis=1)]
            return to_struct_array(
                severity=probs @ self.grades,
                grade=median,
                toxic_probability=p_toxic,
                toxic=p_toxic > 0.5,
            )

        return map_texts(
            text,
            score_batch,
            "severity double, grade int, toxic_probability double, toxic boolean",
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_training_rows: int = 40_000,
    max_features: int = 4096,
    lasso: float = 0.5,
) -> ToxicityModel:
    """Train a toxicity model on the full text of at most `max_training_rows` labelled documents.

    `labels` has `doc_id` and an integer grade column with two or more levels. Feature selection runs in Spark, and only
    the `max_features` most strongly associated with elevated grades enter the penalised fit. Duplicate documents count
    once. With a single grade the model always predicts that grade, and with no labels it predicts grade 0.
    """
    labelled = sample_labelled_texts(documents, labels, label_col, max_training_rows)
    deduplicated = labelled.groupBy("doc_id", "label").agg(
        coalesce(F.max("text"), lit("")).alias("text")
    )
    sample = materialize(
        deduplicated.repartition(get_parallelism(documents.sparkSession)),
        "toxicity-sample",
    )
    vocabulary = _select_features(sample, max_features)

    def vectorize(texts: pa.Array) -> pa.Array:
        rows, columns, values = _build_sparse_matrix(texts, vocabulary)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(
            offsets, to_struct_array(column=columns, value=values)
        )

    features = map_texts(
        "text", vectorize, "array<struct<column: int, value: double>>"
    ).alias("entries")
    table = sample.select("doc_id", "label", features).toArrow().sort_by("doc_id")
    grades, levels = np.unique(table["label"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return ToxicityModel(
            vocabulary[:0],
            np.zeros(0),
            grades if len(grades) else np.zeros(1, int),
            np.zeros(0),
        )
    weights, thresholds = fit_cumulative_link(
        table["entries"].combine_chunks(), levels, len(vocabulary), lasso
    )
    return ToxicityModel(
        vocabulary[weights != 0], weights[weights != 0], grades, thresholds
    )


def _select_features(sample: DataFrame, max_features: int) -> np.ndarray:
    """Return the sorted hashes of the features most significantly associated with grades above the minimum."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", 4 * SLICE_BYTES):
            for hashes, offsets in _extract_feature_hashes(batch["text"]):
                distinct_hashes, _, offsets = value_counts_by_segment(hashes, offsets)
                is_positive = np.repeat(batch["raised"].to_numpy(), np.diff(offsets))
                occurrences = pa.table(
                    {"feature": distinct_hashes.view(np.int64), "raised": is_positive}
                )
                counts = occurrences.group_by("feature", use_threads=False).aggregate(
                    [([], "count_all"), ("raised", "sum")]
                )
                yield from counts.select(
                    ["feature", "count_all", "raised_sum"]
                ).to_batches()

    min_grade = sample.agg(F.min("label")).first()[0]
    binarized = sample.select(
        "text", (col("label") > lit(min_grade)).cast("int").alias("raised")
    )
    base_rate = binarized.agg(avg("raised")).first()[0] or 0
    feature_counts = (
        binarized.mapInArrow(
            compute_partial_counts, "feature long, count_all long, raised_sum long"
        )
        .groupBy("feature")
        .agg(F.sum("count_all").alias("texts"), F.sum("raised_sum").alias("raised"))
        .filter(col("texts") > 1)
    )
    significance = (col("raised") - base_rate * col("texts")) / sqrt("texts")
    has_effect = col("raised") * (1 - base_rate) > _MIN_ODDS_RATIO * base_rate * (
        col("texts") - col("raised")
    )
    top_features = (
        feature_counts.filter(has_effect)
        .orderBy(significance.desc(), "feature")
        .limit(max_features)
    )
    return np.sort(top_features.toArrow()["feature"].to_numpy().view(np.uint64))


def fit_cumulative_link(
    features: pa.ListArray, levels: np.ndarray, n_features: int, lasso: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds to sparse (column, value) rows and their levels by penalised maximum likelihood.

    Gaps between thresholds are fitted in log space to keep the thresholds ordered. Uses the adaptive lasso (Zou, 2006):
    a second fit penalises small weights more heavily, and near-zero weights are then set to exactly 0. Otherwise
    thousands of spurious weights would add up in a very long text.
    """
    rows = features.value_parent_indices().to_numpy()
    columns, values = (field.to_numpy() for field in features.flatten().flatten())
    n_levels = levels.max() + 1

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[:n_features], np.cumsum(
            [params[n_features], *np.exp(params[n_features + 1 :])]
        )

    def objective(
        penalties: np.ndarray, params: np.ndarray
    ) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack(params)
        linear_predictor = np.bincount(rows, values * weights[columns], len(levels))
        cutpoints = np.array([-np.inf, *thresholds, np.inf])
        upper = cutpoints[levels + 1] - linear_predictor
        lower = cutpoints[levels] - linear_predictor
        # sigmoid(u) - sigmoid(l) = sigmoid(u) sigmoid(-l) (1 - exp(l - u)), which is numerically stable in the tails.
        gap_factor = -np.expm1(lower - upper)
        loss = np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
        grad_upper = sigmoid(upper) - 1 / gap_factor
        grad_lower = 1 / gap_factor - sigmoid(-lower)
        smooth_abs = np.hypot(weights, _ROUNDING)
        grad_weights = penalties * weights / smooth_abs - np.bincount(
            columns, values * (grad_upper + grad_lower)[rows], n_features
        )
        grad_thresholds = (
            np.bincount(levels, grad_upper, n_levels)[:-1]
            + np.bincount(levels, grad_lower, n_levels)[1:]
        )
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * [1, *np.diff(thresholds)]
        return loss.sum() + penalties @ smooth_abs, np.concatenate(
            [grad_weights, grad_gaps]
        )

    empirical_cdf = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    logits = np.log(empirical_cdf / (1 - empirical_cdf))
    params = np.concatenate([np.zeros(n_features), logits[:1], np.log(np.diff(logits))])
    params = minimise(partial(objective, np.full(n_features, lasso)), params)
    weights, thresholds = unpack(
        minimise(
            partial(objective, lasso / (np.abs(params[:n_features]) + _SMALL_WEIGHT)),
            params,
        )
    )
    return np.where(np.abs(weights) > _ROUNDING, weights, 0), thresholds


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and the `ToxicityModel.assess` fields for every row, including duplicates."""
    return documents.select("doc_id", model.assess("text").alias("found")).select(
        "doc_id", "found.*"
    )


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows with toxic text, keeping all columns."""
    return documents.filter(~model.assess("text")["toxic"])
