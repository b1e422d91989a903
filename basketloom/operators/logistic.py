"""Binary logistic regression for DataFrames with many rows and a few numeric feature columns.

With eight features, the gradient and Hessian need about fifty sums, which fit in a single
aggregation. Newton's method then converges in about seven scans, whereas MLlib's quasi-Newton
solvers, which are designed for millions of features, take fifty to several hundred.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    exp,
    explode,
    from_json,
    lit,
    stddev_samp,
)

INTERCEPT = "intercept"
COEFFICIENT_SCHEMA = "feature string, coefficient double"
MAX_ITERATIONS = 100
# Training stops when the next step's expected decrease in mean loss is below this threshold.
TOLERANCE = 1e-10
MAX_SWEEPS = 10_000
# Spark disables whole-stage codegen for very wide aggregations, which costs more than an extra scan.
SUMS_PER_SCAN = 64


@dataclass(frozen=True)
class LogisticModel:
    """Fitted coefficients on the original feature scale, with the initial and per-step training loss."""

    weights: Mapping[str, float]
    intercept: float
    losses: Sequence[float] = ()

    def probability(self) -> Column:
        """Return the probability of label 1 as a native Spark expression over the feature columns."""
        log_odds = sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )
        return 1 / (1 + exp(-log_odds))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the coefficients as Parquet. Fails if ``path`` exists."""
        coefficient_table(spark, self).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticModel:
        """Load a model written by :meth:`save`, which stores one row per feature."""
        weights = dict(
            sorted(spark.read.schema(COEFFICIENT_SCHEMA).parquet(path).collect())
        )
        intercept = weights.pop(INTERCEPT)
        return cls(weights, intercept)


def feature_array(features: Sequence[str]) -> Column:
    """Combine the feature columns into an array of doubles."""
    return array(*[col(name).cast("double") for name in features])


def has_both_labels(rows: DataFrame) -> bool:
    """Check whether labels 0 and 1 are both present, as training and ranking require."""
    return tuple(rows.agg(F.min("label"), F.max("label")).first()) == (0, 1)


def fit_logistic(
    rows: DataFrame,
    features: Sequence[str],
    max_iterations: int = MAX_ITERATIONS,
    penalty: float = 0.0,
    l1_share: float = 0.0,
) -> LogisticModel | None:
    """Fit ``label`` on the ``features`` of a materialized DataFrame. Return ``None`` unless both labels occur.

    ``penalty`` is the elastic net regularization strength on the standardized weights, and ``l1_share``
    is the mixing ratio, from ridge (0) to lasso (1). The intercept is not regularized.
    """
    positive_rate, means, stddevs = rows.agg(
        avg("label"), array(*map(avg, features)), array(*map(stddev_samp, features))
    ).first()
    if positive_rate in (None, 0, 1):
        return None
    scales = [1 / stddev if stddev else 0.0 for stddev in stddevs]
    objective = _Objective(
        rows, features, means, scales, penalty * l1_share, penalty * (1 - l1_share)
    )

    weights = np.array(
        [math.log(positive_rate / (1 - positive_rate))] + [0.0] * len(features)
    )
    loss, gradient, hessian = objective.evaluate(weights)
    losses, step_size = [loss], 1.0
    while len(losses) <= max_iterations:
        step, expected_decrease = objective.newton_step(weights, gradient, hessian)
        if step_size * expected_decrease < TOLERANCE:
            break
        loss, *derivatives = objective.evaluate(weights + step_size * step)
        if loss < losses[-1]:
            weights, (gradient, hessian) = weights + step_size * step, derivatives
            losses.append(loss)
            step_size = 1.0
        else:
            step_size /= 2

    coefficients = weights[1:] * scales
    return LogisticModel(
        dict(zip(features, coefficients.tolist())),
        float(weights[0] - coefficients @ means),
        losses,
    )


def fit_concurrently(
    spark: SparkSession, fit_fns: Mapping[str, Callable[[], LogisticModel | None]]
) -> dict[str, LogisticModel | None]:
    """Fit several models concurrently to keep the cluster busy between iterations."""
    with ThreadPoolExecutor(len(fit_fns)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(fit_fn))
            for name, fit_fn in fit_fns.items()
        }
        return {name: future.result() for name, future in futures.items()}


def coefficient_table(spark: SparkSession, model: LogisticModel | None) -> DataFrame:
    """Return ``feature, coefficient`` rows, including the intercept. Empty if ``model`` is ``None``."""
    coefficients = {INTERCEPT: model.intercept, **model.weights} if model else {}
    columns = [
        pa.array(coefficients.keys(), pa.string()),
        pa.array(coefficients.values(), pa.float64()),
    ]
    return spark.createDataFrame(pa.table(columns, ["feature", "coefficient"]))


def loss_table(spark: SparkSession, model: LogisticModel | None) -> DataFrame:
    """Return ``iteration, loss`` rows, with the initial loss at iteration 0. Empty if ``model`` is ``None``."""
    losses = model.losses if model else []
    columns = [pa.array(range(len(losses)), pa.int32()), pa.array(losses, pa.float64())]
    return spark.createDataFrame(pa.table(columns, ["iteration", "loss"]))


class _Objective:
    """Regularized mean log loss as a function of the intercept and the standardized weights."""

    def __init__(
        self,
        rows: DataFrame,
        features: Sequence[str],
        means: Sequence[float],
        scales: Sequence[float],
        l1_penalty: float,
        l2_penalty: float,
    ) -> None:
        columns = [lit(1.0)] + [
            (col(name) - mean) * scale
            for name, mean, scale in zip(features, means, scales)
        ]
        self._rows = rows.select(
            "label", *[column.alias(f"x{i}") for i, column in enumerate(columns)]
        )
        is_regularized = np.arange(len(columns)) > 0
        self._lasso = l1_penalty * is_regularized
        self._ridge = l2_penalty * is_regularized

    def evaluate(self, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the objective value, and the gradient and Hessian of its smooth part."""
        num_weights = len(weights)
        upper_indices = np.triu_indices(len(weights))
        exprs = [
            "1.0D",
            "greatest(log_odds, 0) + log1p(exp(-abs(log_odds))) - label * log_odds",
            *[f"(chance - label) * x{i}" for i in range(num_weights)],
            *[f"variance * x{i} * x{j}" for i, j in zip(*upper_indices)],
        ]
        # Pass the weights as a column instead of literals so that the generated code is identical
        # across iterations and is compiled only once.
        weights_col = explode(
            from_json(lit(json.dumps([weights.tolist()])), "array<array<double>>")
        )
        scored_df = (
            self._rows.withColumn("weights", weights_col)
            .selectExpr(
                "*",
                " + ".join(f"weights[{i}] * x{i}" for i in range(num_weights))
                + " AS log_odds",
            )
            .selectExpr("*", "1 / (1 + exp(-log_odds)) AS chance")
            .selectExpr("*", "chance * (1 - chance) AS variance")
        )
        totals = []
        for start in range(0, len(exprs), SUMS_PER_SCAN):
            sums_sql = ", ".join(
                f"sum({expr})" for expr in exprs[start : start + SUMS_PER_SCAN]
            )
            totals += scored_df.selectExpr(f"array({sums_sql})").first()[0]

        (_, loss), gradient, upper_triangle = np.split(
            np.array(totals) / totals[0], [2, 2 + num_weights]
        )
        hessian = np.zeros((num_weights, num_weights))
        hessian[upper_indices] = hessian.T[upper_indices] = upper_triangle
        penalty = self._lasso @ np.abs(weights) + self._ridge @ weights**2 / 2
        return (
            float(loss + penalty),
            gradient + self._ridge * weights,
            hessian + np.diag(self._ridge),
        )

    def newton_step(
        self, weights: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return the step that minimizes the local quadratic model, and its first-order decrease in loss.

        With an L1 penalty, the minimum is found by coordinate descent (Friedman et al., 2010).
        """
        if not self._lasso.any():
            step = np.linalg.lstsq(hessian, -gradient, rcond=1e-13)[0]
            return step, -gradient @ step
        new_weights = weights.copy()
        for _ in range(MAX_SWEEPS):
            prev_weights = new_weights.copy()
            for i in np.flatnonzero(hessian.diagonal()):
                rho = (
                    hessian[i, i] * new_weights[i]
                    - gradient[i]
                    - hessian[i] @ (new_weights - weights)
                )
                new_weights[i] = (
                    math.copysign(max(abs(rho) - self._lasso[i], 0), rho)
                    / hessian[i, i]
                )
            if np.abs(new_weights - prev_weights).max() < TOLERANCE:
                break
        step = new_weights - weights
        return (
            step,
            self._lasso @ (np.abs(weights) - np.abs(new_weights)) - gradient @ step,
        )
