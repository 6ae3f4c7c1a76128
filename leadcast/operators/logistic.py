"""L2-regularised logistic regression on sparse features whose scale must be preserved.

``pyspark.ml`` always optimises over standardised features, even when the penalty applies to the
original scale. Rare features make that problem so ill-conditioned that it needs thousands of passes
to converge, while L-BFGS on the unstandardised features needs a few dozen. Gradients are summed per
partition, and only the ``treeReduce`` total is returned to the driver.
"""

from __future__ import annotations

import math
import operator
from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from leadcast.operators.skew import task_count

_LBFGS_HISTORY_SIZE = 20
# Each pass is short, so small inputs run faster with fewer tasks.
_ENTRIES_PER_TASK = (1_000_000, 30_000_000)
_SUMS_PER_REDUCER = 32


def fit_logistic(
    examples: DataFrame,
    scales: np.ndarray,
    l2_penalty: float,
    tolerance: float,
    max_iterations: int = 1_000,
) -> tuple[np.ndarray, float]:
    """Return the coefficients and unpenalised intercept that minimise the regularised total log loss.

    Args:
        examples: Materialized rows from both classes, each with a ``label`` of 0 or 1 and the
            indices of its active features in ``positions``.
        scales: The value of each feature when active. Inactive features are 0.
        l2_penalty: Regularisation strength, applied to half the sum of squared coefficients.
        tolerance: Stop when the expected relative decrease in the objective falls below this value.
    """
    entry_count = examples.agg(F.sum(F.size("positions"))).first()[0]
    num_tasks = task_count(examples, entry_count, *_ENTRIES_PER_TASK)
    reduce_depth = max(1, math.ceil(math.log(num_tasks, _SUMS_PER_REDUCER)))
    blocks = _build_blocks(examples.coalesce(num_tasks)).persist(
        StorageLevel.MEMORY_AND_DISK
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1] * scales
        intercept = params[-1]

        def compute_gradient_and_loss(block: tuple[np.ndarray, ...]) -> np.ndarray:
            labels, sizes, positions = block
            row_indices = np.arange(len(labels)).repeat(sizes)
            margins = intercept + np.bincount(
                row_indices, weights[positions], len(labels)
            )
            softplus = np.logaddexp(0, margins)
            errors = np.exp(margins - softplus) - labels
            weight_gradient = np.bincount(positions, errors[row_indices], len(weights))
            return np.r_[
                weight_gradient, errors.sum(), (softplus - labels * margins).sum()
            ]

        totals = blocks.map(compute_gradient_and_loss).treeReduce(
            operator.add, reduce_depth
        )
        l2_gradient = l2_penalty * np.r_[params[:-1], 0]
        return (
            totals[-1] + l2_gradient @ params / 2,
            totals[:-1] * np.r_[scales, 1] + l2_gradient,
        )

    try:
        solution = _minimise_lbfgs(
            objective, np.zeros(len(scales) + 1), tolerance, max_iterations
        )
    finally:
        blocks.unpersist()
    return solution[:-1], float(solution[-1])


def _build_blocks(examples: DataFrame) -> RDD:
    """Batch labels, feature counts and positions into NumPy arrays to avoid converting on every pass."""
    schema = pa.schema({"label": pa.float64(), "positions": pa.list_(pa.int32())})

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"block": [batch.cast(schema).serialize().to_pybytes()]}
            )

    def deserialize_block(row: Row) -> tuple[np.ndarray, ...]:
        labels, positions = pa.ipc.read_record_batch(row.block, schema).columns
        return (
            labels.to_numpy(),
            positions.value_lengths().to_numpy(),
            positions.flatten().to_numpy(),
        )

    return (
        examples.select(*schema.names)
        .mapInArrow(serialize_batches, "block binary")
        .rdd.map(deserialize_block)
    )


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    tolerance: float,
    max_iterations: int,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search on a convex objective returning (value, gradient)."""
    value, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    step = -gradient / max(np.linalg.norm(gradient), 1)
    for _ in range(max_iterations):
        if -(gradient @ step) <= tolerance * value:
            break
        new_value, new_gradient = objective(params + step)
        if new_value > value + 1e-4 * (gradient @ step):
            step = step / 4
            continue
        history.append((step, new_gradient - gradient))
        params = params + step
        value = new_value
        gradient = new_gradient
        step = _lbfgs_direction(gradient, history)
    return params


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the search direction by two-loop recursion over past steps and gradient differences."""
    direction, alphas = -gradient, []
    for step, gradient_diff in reversed(history):
        alphas.append((step @ direction) / (step @ gradient_diff))
        direction -= alphas[-1] * gradient_diff
    step, gradient_diff = history[-1]
    direction *= (step @ gradient_diff) / (gradient_diff @ gradient_diff)
    for (step, gradient_diff), alpha in zip(history, reversed(alphas)):
        direction += step * (
            alpha - (gradient_diff @ direction) / (step @ gradient_diff)
        )
    return direction
