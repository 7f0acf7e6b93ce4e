"""Shared utilities for trained operators: bounded sampling of labelled rows and a numerical optimiser."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from castgauge.llm.batches import readable
from castgauge.sources.storage import materialize

_HASH_BUCKETS = 1 << 52


def hash_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic pseudo-random number in [0, 1)."""
    return pmod(xxhash64(*keys), lit(_HASH_BUCKETS)) / _HASH_BUCKETS


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for at most `max_rows` labelled ids, sampled by id hash.

    Null ids and null labels are ignored, and an id with several labels gets the maximum. The texts are not shuffled,
    so duplicate document rows are preserved.
    """
    labelled = labels.select("doc_id", col(label_col).alias("label")).dropna()
    # Downsample first to keep the final top-k small regardless of the number of partitions.
    candidates = labelled.filter(
        hash_uniform("doc_id")
        < 2 * max_rows / max(labelled.select("doc_id").distinct().count(), 1)
    )
    sampled = (
        candidates.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(hash_uniform("doc_id"))
        .limit(max_rows)
    )
    return documents.select("doc_id", readable("text")).join(
        broadcast(materialize(sampled, "training-ids")), "doc_id"
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    max_steps: int = 300,
) -> np.ndarray:
    """Minimise a smooth objective that returns (loss, gradient), using L-BFGS with a backtracking line search."""
    params = initial_params
    loss, gradient = objective(params)
    history = deque(maxlen=10)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        for _ in range(40):
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
            step = step / 2
        if not loss - new_loss > 1e-9 * abs(loss):
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction = gradient.copy()
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - grad_diff @ direction / (step @ grad_diff))
    return direction
