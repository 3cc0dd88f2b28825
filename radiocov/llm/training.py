"""Shared classifier training utilities: bounded sampling of labelled documents, and L-BFGS."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, make_valid_utf8, xxhash64

from radiocov.llm.frames import column, id_column, string_column


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    limit: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Sample at most ``limit`` documents by id hash, returning ``id``, ``text`` and 0/1 ``label``.

    Null ids and labels are ignored. Duplicate labels are resolved by majority vote, with ties going
    to 1. Documents are deduplicated by id, keeping the lexicographically smallest text.
    """
    sampled_labels_df = (
        labels.select(
            id_column(id_col).alias("id"),
            column(label_col).cast("double").alias("vote"),
        )
        .dropna()
        .groupBy("id")
        .agg((avg("vote") >= 0.5).cast("int").alias("label"))
        .orderBy(xxhash64("id"), "id")
        .limit(limit)
    )
    return (
        docs.select(
            id_column(id_col).alias("id"), string_column(text_col).alias("text")
        )
        .join(broadcast(sampled_labels_df), "id")
        .groupBy("id", "label")
        .agg(make_valid_utf8(F.min("text")).alias("text"))
    )


def minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    steps: int,
    tolerance: float = 1e-7,
) -> np.ndarray:
    """Minimise ``objective``, which returns a loss and its gradient, by L-BFGS with backtracking.

    Stops early when a step's relative improvement in the loss is no more than ``tolerance``.
    """
    loss, gradient = objective(params)
    history = deque(maxlen=10)
    for _ in range(steps):
        step = -_lbfgs_direction(gradient, history)
        for _ in range(30):
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
            step /= 2
        if not loss - new_loss > tolerance * abs(loss):
            break
        grad_delta = new_gradient - gradient
        if step @ grad_delta > 1e-12:
            history.append((step, grad_delta))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the two-loop recursion."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
