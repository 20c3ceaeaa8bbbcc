"""Latency and throttling models for tuning batch limits, timeouts, node choice and scheduling.

Both are generalized linear models with one effect per node. Attempts are first aggregated into
cells by binned feature values. Each Newton step then runs two aggregations: one per node, and one
that eliminates the node effects, so only a small matrix for the shared features is collected to
the driver. Sums use decimals so that predictions do not depend on row order or partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    cos,
    count_distinct,
    exp,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    octet_length,
    pmod,
    replace,
    sin,
    unix_seconds,
)

from docsink.operators.skew import MAX_BROADCAST_ROWS, join_lookup
from docsink.plans.names import to_utc
from docsink.sinks.client import THROTTLED
from docsink.storage import ScratchTables, materialize

# Each log-scale bin covers sizes within about 3% of each other.
_BINS_PER_LOG_UNIT = 32
_DAILY_HARMONICS = (1, 2, 3)
_RIDGE = 1e-2
# Shrinks the effects of nodes with very few attempts towards zero.
_NODE_RIDGE = 0.5
_MAX_ITERATIONS = 12
_CONVERGENCE_TOLERANCE = 0.02
_MAX_LOG_MS = math.log(2**31)


def predict_latency(
    requests: DataFrame, attempts: DataFrame, since: datetime
) -> DataFrame:
    """Compute ``predicted_ms`` for successful attempts at or after ``since``.

    The model is trained on earlier attempts. Log latency is quadratic in log body size, with
    additional terms for line count and node. Without training data, the prediction is 1.
    """
    successful = attempts.where((col("http_status") == 200) & (col("elapsed_ms") > 0))
    successful = successful.select(
        "request_id", "attempt_no", "elapsed_ms", "node_address", "sent_at"
    )
    train_df, test_df = _train_test_split(successful, requests, since)
    log_bytes = col("log_bytes")
    model = _fit(
        train_df, log("elapsed_ms"), [log_bytes * log_bytes], is_logistic=False
    )
    predicted_ms = exp(_clamp(col("linear"), 0.0, _MAX_LOG_MS)).alias("predicted_ms")
    return model.predict(test_df).select(
        "request_id", "attempt_no", "elapsed_ms", predicted_ms
    )


def predict_throttling(
    requests: DataFrame, attempts: DataFrame, since: datetime
) -> DataFrame:
    """Predict the throttling probability (``risk``) of first attempts at or after ``since``.

    Trains a logistic regression on earlier first attempts, using size, line count, node and
    Fourier features of the UTC hour. The risk is 0.5 unless the training data has both classes.
    """
    first_attempts = attempts.where(
        (col("attempt_no") == 1) & col("http_status").isNotNull()
    ).select(
        "request_id",
        "node_address",
        "sent_at",
        floor(pmod(unix_seconds("sent_at"), lit(86_400)) / 3_600).alias("hour"),
        (col("http_status") == THROTTLED).alias("throttled"),
    )
    train_df, test_df = _train_test_split(first_attempts, requests, since)
    angle = col("hour") * (2 * math.pi / 24)
    fourier_terms = [
        fn(angle * harmonic) for harmonic in _DAILY_HARMONICS for fn in (sin, cos)
    ]
    model = _fit(
        train_df, col("throttled").cast("int"), fourier_terms, is_logistic=True
    )
    risk = _logistic(col("linear")).alias("risk")
    return model.predict(test_df).select("request_id", "throttled", risk)


def _train_test_split(
    attempts: DataFrame, requests: DataFrame, since: datetime
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate attempts, add request size features, and split into train/test at ``since``."""
    n_bytes = octet_length("body")
    n_lines = n_bytes - octet_length(replace("body", lit("\n"), lit("")))
    sizes = requests.select(
        "request_id",
        _log_bin(n_bytes).alias("log_bytes"),
        _log_bin(n_lines).alias("log_lines"),
    )
    examples = materialize(attempts.distinct().join(sizes, "request_id"), "examples")
    is_train = col("sent_at") < lit(to_utc(since))
    return examples.where(is_train), examples.where(~is_train)


@dataclass(frozen=True)
class _FittedModel:
    """A fitted GLM: a feature array (``terms``), coefficients (``slopes``) and per-node effects."""

    terms: Column
    slopes: Sequence[float] = ()
    effects: DataFrame | None = None
    n_nodes: int = 0

    def predict(self, attempts: DataFrame) -> DataFrame:
        """Add the linear predictor as ``linear``, which is 0 for an untrained model."""
        if self.effects is None:
            return attempts.withColumn("linear", lit(0.0))
        return self.with_linear(
            attempts.withColumns({"node": _node_key(), "terms": self.terms})
        )

    def with_linear(self, df: DataFrame) -> DataFrame:
        """Like :meth:`predict`, for a DataFrame that already has ``node`` and ``terms``."""
        if self.n_nodes <= MAX_BROADCAST_ROWS:
            df = df.join(broadcast(self.effects), "node", "left")
        else:
            df = join_lookup(df, self.effects, "node", ["terms"])
        dot_product = " + ".join(
            f"terms[{i}] * {slope!r}D" for i, slope in enumerate(self.slopes)
        )
        return df.withColumn("linear", expr(f"{dot_product} + coalesce(effect, 0)"))


def _fit(
    train_df: DataFrame, label: Column, extra_terms: Sequence[Column], is_logistic: bool
) -> _FittedModel:
    """Fit a GLM by iteratively reweighted least squares (IRLS).

    The model has an intercept, size and line count terms, ``extra_terms`` and per-node effects.
    """
    terms = [lit(1.0), "log_bytes", "log_lines", *extra_terms]
    model = _FittedModel(array(*terms))
    n = col("n")
    mean = col("mean")
    linear = col("linear")
    cells = train_df.groupBy(_node_key().alias("node"), model.terms.alias("terms")).agg(
        F.count("*").alias("n"),
        avg(label.cast("decimal(18,9)")).cast("double").alias("mean"),
    )
    with ScratchTables(train_df.sparkSession) as scratch:
        cells = scratch.table(cells, "cells")
        n_nodes, min_mean, max_mean = cells.agg(
            count_distinct("node"), F.min(mean), F.max(mean)
        ).first()
        if n_nodes == 0 or (is_logistic and (max_mean == 0 or min_mean == 1)):
            return model
        probability = _logistic(linear)
        variance = probability * (1 - probability) if is_logistic else lit(1.0)
        working_response = (
            linear + (mean - probability) / variance if is_logistic else mean
        )
        irls_cols = {"w": n * variance, "v": array_append("terms", working_response)}
        scored = cells.withColumn(
            "linear", log((n * mean + 0.5) / (n - n * mean + 0.5))
        )
        for _ in range(_MAX_ITERATIONS if is_logistic else 1):
            slopes, effects = _solve_weighted_least_squares(
                scored.withColumns(irls_cols), len(terms) + 1, scratch
            )
            max_delta = np.abs(np.subtract(slopes, model.slopes or np.inf)).max()
            model = _FittedModel(model.terms, slopes, effects, n_nodes)
            scored = model.with_linear(cells)
            if max_delta < _CONVERGENCE_TOLERANCE:
                break
        return _FittedModel(
            model.terms,
            model.slopes,
            materialize(model.effects, "node-effects"),
            n_nodes,
        )


def _solve_weighted_least_squares(
    df: DataFrame, width: int, scratch: ScratchTables
) -> tuple[list[float], DataFrame]:
    """Regress the last element of ``v`` on the others with weights ``w``.

    ``v[0]`` must be 1 (the intercept term). Returns the coefficients and the per-node effects.
    """
    pairs = list(combinations_with_replacement(range(width), 2))

    def exact_sums(template: str) -> Column:
        terms = (
            template.format(i=i, j=j, pair=pair) for pair, (i, j) in enumerate(pairs)
        )
        sums = (f"double(sum(CAST({term} AS DECIMAL(38, 12))))" for term in terms)
        return expr(f"array({', '.join(sums)})")

    # Since v[0] is 1, the leading entries m[i] are the first moments: the weighted sums of v[i].
    moments = df.groupBy("node").agg(exact_sums("w * v[{i}] * v[{j}]").alias("m"))
    moments = scratch.table(
        moments.withColumn("own", col("m")[0] + _NODE_RIDGE), "node-moments"
    )
    normal_matrix = np.zeros((width, width))
    within_node_moments = exact_sums("m[{pair}] - m[{i}] * m[{j}] / own")
    (normal_matrix[np.triu_indices(width)],) = moments.agg(within_node_moments).first()
    normal_matrix += np.triu(normal_matrix, 1).T + _RIDGE * np.eye(width)
    slopes = np.linalg.solve(normal_matrix[:-1, :-1], normal_matrix[:-1, -1]).tolist()
    explained = " + ".join(f"m[{i}] * {slope!r}D" for i, slope in enumerate(slopes))
    return slopes, moments.selectExpr(
        "node", f"(m[{width - 1}] - ({explained})) / own AS effect"
    )


def _node_key() -> Column:
    """Build a non-null join key from ``node_address``."""
    return coalesce(concat(lit("@"), "node_address"), lit(""))


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + exp(-_clamp(log_odds, -20.0, 20.0)))


def _log_bin(count: Column) -> Column:
    return F.round(log1p(count) * _BINS_PER_LOG_UNIT) / _BINS_PER_LOG_UNIT


def _clamp(value: Column, lower: float, upper: float) -> Column:
    return least(greatest(value, lit(lower)), lit(upper))
