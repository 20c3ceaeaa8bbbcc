"""Validate each job's output against expected rows, or against invariants and error bounds."""

import json
import math
import statistics
from collections import Counter
from datetime import UTC, datetime
from decimal import Decimal

from tests.helpers import assert_same_rows
from tests.plain import formats, loads, logs, transforms
from tests.plain.tables import group_by, values


def check_job(name, rows, tables):
    """Assert that ``rows`` are valid output of the named job for the input ``tables``."""
    if name in PROPERTY_CHECKS:
        PROPERTY_CHECKS[name](rows, tables)
        return
    (reference_impl,) = [
        getattr(m, name) for m in (transforms, loads, logs) if hasattr(m, name)
    ]
    assert_same_rows(rows, list(reference_impl(tables)))


def _check_embed_json_column(rows, t):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }

    def parse_exact(text):
        return json.loads(text, parse_float=Decimal)

    assert len(rows) == len(t.rows)
    for (*key, kind, channel, doc), row in zip(sorted(rows), t.rows):
        assert key == [row["task_id"], row["row_no"]]
        parsed = formats.parse_json(row["attrs"], unique_keys=True)
        if row["attrs"] is None:
            assert (kind, channel, doc) == (
                "absent",
                None,
                formats.encode({"id": row["id"]}),
            )
        elif parsed is formats.INVALID_JSON:
            assert (kind, channel, doc) == ("invalid", None, None), row["attrs"]
        else:
            id_field = {} if row["id"] is None else {"id": row["id"]}
            assert kind == json_types.get(type(parsed), "number"), row["attrs"]
            assert channel == formats.as_string(
                formats.get_nested_value(parsed, "channel")
            )
            assert parse_exact(doc) == {**id_field, "attrs": parse_exact(row["attrs"])}
            assert "\n" not in doc and "\r" not in doc


def _check_id_sharded_batches(rows, t):
    expected = [values(row, "task_id", "row_no", "id") for row in t.rows]
    assert_same_rows([row[:3] for row in rows], expected)
    rows_per_shard, shard_by_key = Counter(), {}
    for task_id, row_no, row_id, shard, batch_no, pos in sorted(rows):
        shard_key = (task_id, row_no) if row_id is None else row_id
        assert 0 <= shard < 64 and shard_by_key.setdefault(shard_key, shard) == shard
        assert (batch_no, pos) == divmod(rows_per_shard[shard], 100)
        rows_per_shard[shard] += 1
    max_keys_per_shard = max(Counter(shard_by_key.values()).values(), default=0)
    assert max_keys_per_shard <= 1.5 * len(shard_by_key) / 64 + 30


def _check_balanced_shards(rows, t):
    total = sum(row["doc_bytes"] for row in t.rows)
    offset = 0
    expected = []
    for row in t.rows:
        expected.append(
            (*values(row, "task_id", "row_no", "doc_bytes"), offset * 64 // total)
        )
        offset += row["doc_bytes"]
    assert_same_rows(rows, expected)


def _check_approx_index_size(rows, t):
    assert sorted(row[0] for row in rows) == ["account", "event_time", "id"]
    for id_column, n_rows, n_without_id, est_ids, est_docs in rows:
        ids = [formats.encode_doc_id(row[id_column]) for row in t.purchases]
        n_ids = len(set(ids) - {None})
        assert (n_rows, n_without_id) == (len(ids), ids.count(None))
        assert est_docs == est_ids + n_without_id
        assert abs(est_ids - n_ids) <= max(2, 0.05 * n_ids)


def _check_approx_hot_ids(rows, t):
    writes = Counter(
        (id_column, str(row[id_column]))
        for row in t.purchases
        for id_column in ("id", "account")
        if row[id_column] is not None
    )
    n_rows = len(t.purchases)
    estimates = {(id_column, doc_id): estimate for id_column, doc_id, estimate in rows}
    assert len(estimates) == len(rows)
    assert {
        key for key, count in writes.items() if count > 0.002 * n_rows
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert writes[key] >= 0.001 * n_rows
        assert abs(estimate - writes[key]) <= 0.0005 * n_rows


def _check_approx_document_sizes(rows, t):
    docs_by_index = group_by(t.index_docs, "index_name")
    assert sorted(row[0] for row in rows) == sorted(docs_by_index)
    for index_name, n_docs, max_bytes, *estimates in rows:
        sizes = sorted(
            formats.size(record["doc"]) for record in docs_by_index[index_name]
        )
        assert (n_docs, max_bytes, estimates) == (
            len(sizes),
            sizes[-1],
            sorted(estimates),
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            ranks = [
                rank for rank, size in enumerate(sizes, start=1) if size == estimate
            ]
            assert (
                min(abs(rank - quantile * n_docs) for rank in ranks)
                <= 0.005 * n_docs + 1
            )


def _train_test_split(t, predicate):
    """Deduplicate and filter attempts of known requests, then split by date into train and test."""
    known_ids = {request["request_id"] for request in t.bulk_requests}
    deduped = {values(row, "request_id", "attempt_no"): row for row in t.bulk_attempts}
    attempts = [
        row
        for row in deduped.values()
        if row["request_id"] in known_ids and predicate(row)
    ]
    cutoff = datetime(2024, 11, 1, tzinfo=UTC)
    train = [row for row in attempts if row["sent_at"] < cutoff]
    return train, [row for row in attempts if row["sent_at"] >= cutoff]


def _check_request_latency_model(rows, t):
    train, test = _train_test_split(
        t, lambda r: r["http_status"] == 200 and (r["elapsed_ms"] or 0) > 0
    )
    expected = [values(row, "request_id", "attempt_no", "elapsed_ms") for row in test]
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 < predicted < math.inf for *_, predicted in rows)
    if len(train) >= 200 and len(test) >= 50:
        median = statistics.median(row["elapsed_ms"] for row in train)
        error = sum(
            abs(math.log(predicted / elapsed)) for *_, elapsed, predicted in rows
        )
        assert error <= 0.6 * sum(
            abs(math.log(median / row["elapsed_ms"])) for row in test
        )


def _check_throttle_risk_model(rows, t):
    splits = _train_test_split(
        t, lambda row: row["attempt_no"] == 1 and row["http_status"] is not None
    )
    expected = [(row["request_id"], row["http_status"] == 429) for row in splits[1]]
    assert_same_rows([row[:2] for row in rows], expected)
    assert all(0 <= risk <= 1 for *_, risk in rows)
    class_counts = [
        Counter(row["http_status"] == 429 for row in split) for split in splits
    ]
    if all(counts[label] >= 100 for counts in class_counts for label in (True, False)):
        positives, negatives = (
            [r[2] for r in rows if r[1] is label] for label in (True, False)
        )
        u_statistic = sum(
            (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
        )
        assert u_statistic / (len(positives) * len(negatives)) >= 0.7


PROPERTY_CHECKS = {
    "embed_json_column": _check_embed_json_column,
    "id_sharded_batches": _check_id_sharded_batches,
    "balanced_shards": _check_balanced_shards,
    "approx_index_size": _check_approx_index_size,
    "approx_hot_ids": _check_approx_hot_ids,
    "approx_document_sizes": _check_approx_document_sizes,
    "request_latency_model": _check_request_latency_model,
    "throttle_risk_model": _check_throttle_risk_model,
}
