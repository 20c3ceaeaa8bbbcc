"""Tests for the response models, which must use only data available before prediction time."""

from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, lit, when

from docsink.audit.models import predict_latency, predict_throttling
from docsink.jobs.data import read_table
from tests.helpers import assert_same_rows, collect_rows

NOVEMBER_START = datetime(2024, 11, 1, tzinfo=UTC)
OLD_TIMESTAMP = datetime(2000, 1, 1, tzinfo=UTC)


@pytest.fixture(scope="module")
def captures(spark, sample_dir):
    return [
        read_table(spark, sample_dir, name)
        for name in ("bulk_requests", "bulk_attempts")
    ]


@pytest.mark.parametrize(
    ("predict", "outcome", "prediction"),
    [
        (predict_latency, "elapsed_ms", "predicted_ms"),
        (predict_throttling, "http_status", "risk"),
    ],
)
def test_predictions_ignore_future_outcomes_and_partitioning(
    captures, predict, outcome, prediction
):
    requests_df, attempts_df = captures
    should_modify = (col("sent_at") >= lit(NOVEMBER_START)) & (col(outcome) > 0)
    modified_df = attempts_df.withColumns(
        {outcome: when(should_modify, 429).otherwise(col(outcome)), "reply": lit("")}
    )
    baseline_df = predict(requests_df, attempts_df, NOVEMBER_START).select(
        "request_id", prediction
    )
    actual_df = predict(
        requests_df.repartition(3), modified_df.repartition(5), NOVEMBER_START
    )
    assert baseline_df.select(prediction).distinct().count() > 1
    assert_same_rows(
        collect_rows(actual_df.select("request_id", prediction)),
        collect_rows(baseline_df),
    )


def test_detects_low_traffic_degraded_node_among_hundreds(spark):
    ids_df = spark.range(12_020).selectExpr(
        "id AS request_id", "IF(id < 12000, id % 300, -1) AS node"
    )
    requests_df = ids_df.selectExpr(
        "request_id", "repeat('x', 100 + request_id % 7) AS body"
    )
    attempts_df = ids_df.selectExpr(
        "request_id",
        "1 AS attempt_no",
        "string(node) AS node_address",
        "timestamp(IF(request_id % 4000 < 4, '2024-11-05', '2024-10-05')) AS sent_at",
        "IF(node < 0, 900, 100) AS elapsed_ms",
        "IF(pmod(hash(request_id), IF(node < 0, 2, 20)) = 0, 429, 200) AS http_status",
    )
    for predict in (predict_latency, predict_throttling):
        predictions = collect_rows(predict(requests_df, attempts_df, NOVEMBER_START))
        degraded_predictions = [row[-1] for row in predictions if row[0] >= 12_000]
        assert min(degraded_predictions) > 3 * max(
            row[-1] for row in predictions if row[0] < 12_000
        )


@pytest.mark.parametrize(
    ("predict", "fallback"), [(predict_latency, 1), (predict_throttling, 0.5)]
)
def test_prediction_uses_fallback_without_training_data(captures, predict, fallback):
    assert {row[-1] for row in collect_rows(predict(*captures, OLD_TIMESTAMP))} == {
        fallback
    }
