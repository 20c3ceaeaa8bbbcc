"""Expected output of the scan, encoding, batching and profiling jobs."""

import hashlib
import math
from collections import Counter
from zoneinfo import ZoneInfo

import numpy as np

from tests.plain import formats
from tests.plain.formats import (
    FIELDS,
    encode_bulk_action,
    encode_document,
    encode,
    encode_doc_id,
    select_fields,
    size,
)
from tests.plain.tables import group_by, values

ROW_KEY_COLUMNS = ("task_id", "row_no")


def conform_types(t):
    def localize_to_tokyo(naive_timestamp):
        return naive_timestamp and naive_timestamp.replace(
            tzinfo=ZoneInfo("Asia/Tokyo")
        )

    for row in t.accounts:
        address = row["address"] or {}
        yield (
            *values(row, "account", "tier", "logins", "rating", "credit", "opened_on"),
            localize_to_tokyo(row["seen_at"]),
            row["address"] is not None,
            address.get("postcode"),
            localize_to_tokyo(address.get("moved_at")),
        )


def csv_typed_scan(t):
    return [values(line, "file_path", "line_no", "reason", *FIELDS) for line in t.csv]


def csv_dialect_scan(t):
    dialects = {
        "escape": {"escape": "\\"},
        "trim_if_not_quoted": {"trim": True},
        "allow_extra_columns": {"extra": True},
        "allow_optional_columns": {"optional": True},
        "all": {"escape": "\\", "trim": True, "extra": True, "optional": True},
    }
    for name, options in dialects.items():
        for line in t.csv:
            record = line["raw_line"].removesuffix("\r")
            error, fields = formats.parse_csv_record(record, **options)
            yield name, line["file_path"], line["line_no"], error, *values(
                fields, *FIELDS
            )


def csv_multiline_scan(t):
    return [
        values(record, "file_path", "record_no", "reason", *FIELDS)
        for record in t.forms
    ]


def jsonl_typed_scan(t):
    return [values(line, "file_path", "line_no", "reason", *FIELDS) for line in t.jsonl]


def file_intake_report(t):
    for fmt, all_lines, parsed in (
        ("csv", t.csv_lines, t.csv),
        ("jsonl", t.json_lines, t.jsonl),
    ):
        records, first_paths = group_by(parsed, "file_path"), {}
        for path, lines in sorted(group_by(all_lines, "file_path").items()):
            content = frozenset(values(line, "line_no", "raw_line") for line in lines)
            invalid = [
                record["line_no"] for record in records[path] if record["reason"]
            ]
            n_valid = len(records[path]) - len(invalid)
            first_invalid = min(invalid, default=None)
            yield fmt, path, len(lines), n_valid, len(
                invalid
            ), first_invalid, first_paths.get(content)
            first_paths.setdefault(content, path)


def encode_documents(t):
    return [values(row, *ROW_KEY_COLUMNS, "doc", "doc_bytes") for row in t.rows]


def encode_explicit_nulls(t):
    for row in t.rows:
        doc = encode_document(row, fill=True)
        n_nulls = sum(row[name] is None for name in FIELDS)
        yield *values(row, *ROW_KEY_COLUMNS), doc, n_nulls, size(doc) - row["doc_bytes"]


def encode_zoned_timestamps(t):
    for row in t.rows:
        for zone in ("Asia/Tokyo", "America/New_York", "+05:30"):
            yield *values(row, *ROW_KEY_COLUMNS), zone, encode(
                select_fields(row, ("event_time", "purchase")), zone
            )


def encode_rich_types(t):
    for row in t.accounts:
        rating = None if row["rating"] is None else np.float32(row["rating"])
        yield row["account"], encode({**row, "rating": rating})


def bulk_action_lines(t):
    for row in t.rows:
        for name in ("id", "event_time", "comment_text"):
            yield *values(row, *ROW_KEY_COLUMNS), name, encode_doc_id(
                row[name]
            ), encode_bulk_action(encode_doc_id(row[name]))


def count_capped_batches(t):
    for task, batch_no, rows in t.batches(1000, math.inf):
        yield task, batch_no, len(rows), rows[0]["row_no"], rows[-1]["row_no"]


def byte_capped_batches(t):
    for _, batch_no, rows in t.batches(100, 18_000):
        for pos, row in enumerate(rows):
            yield *values(row, *ROW_KEY_COLUMNS, "doc_bytes"), batch_no, pos


def bulk_request_bodies(t):
    for task, batch_no, rows in t.batches():
        path = "/last_purchase/purchase/_bulk"
        yield task, batch_no, path, len(rows), _bytes(rows), _build_bulk_body(
            rows, "account"
        )


def bulk_file_export(t):
    for task, batch_no, rows in t.batches():
        content = _build_bulk_body(rows, "id").encode()
        yield task, batch_no, len(rows), len(content), hashlib.sha256(
            content
        ).hexdigest()


def task_counts(t):
    n_requests = Counter(task for task, _, _ in t.batches())
    for task, rows in group_by(t.rows, "task_id").items():
        yield task, len(rows), n_requests[task], _bytes(rows), len(t.rows)


def bulk_cap_sweep(t):
    for bulk_actions in (100, 1000, 5000):
        for bulk_size in (65_536, 5_242_880):
            batches = [rows for _, _, rows in t.batches(bulk_actions, bulk_size)]
            under_byte_cap = [rows for rows in batches if _bytes(rows) < bulk_size]
            n_count_capped = sum(len(rows) == bulk_actions for rows in under_byte_cap)
            yield (
                *(bulk_actions, bulk_size, len(batches)),
                *(
                    len(batches) - len(under_byte_cap),
                    n_count_capped,
                    len(under_byte_cap) - n_count_capped,
                ),
                max(map(len, batches), default=0),
                max(map(_bytes, batches), default=0),
            )


def largest_documents(t):
    top = sorted(t.rows, key=lambda row: -row["doc_bytes"])[:100]
    return [
        (rank, *values(row, *ROW_KEY_COLUMNS, "id", "doc_bytes"))
        for rank, row in enumerate(top, start=1)
    ]


def id_conflicts(t):
    for row_id, rows in group_by(t.rows, "id").items():
        if row_id is not None and len(rows) > 1:
            last_doc_by_task = {row["task_id"]: row["doc"] for row in rows}
            n_versions = len({row["doc"] for row in rows})
            yield row_id, len(rows), len(last_doc_by_task), n_versions, len(
                set(last_doc_by_task.values())
            ) > 1


def field_type_census(t):
    def infer_types(path, value):
        if isinstance(value, list):
            for element in value:
                yield from infer_types(path, element)
        elif isinstance(value, dict):
            if path:
                yield ".".join(path), "object"
            for key, child in value.items():
                yield from infer_types([*path, key], child)
        elif isinstance(value, formats.NumberLiteral):
            yield ".".join(path), "integer" if value.is_integer else "fraction"
        elif value is not None:
            yield ".".join(path), "boolean" if isinstance(value, bool) else "string"

    parsed = (formats.parse_json(line["raw_line"]) for line in t.json_lines)
    n_lines = Counter(
        field
        for root in parsed
        if isinstance(root, dict)
        for field in set(infer_types([], root))
    )
    n_types = Counter(path for path, _ in n_lines)
    return [
        (path, dtype, count, n_types[path] > 1)
        for (path, dtype), count in n_lines.items()
    ]


def _bytes(rows):
    return sum(row["doc_bytes"] for row in rows)


def _build_bulk_body(rows, id_column):
    return "".join(
        f"{encode_bulk_action(encode_doc_id(row[id_column]))}\n{row['doc']}\n"
        for row in rows
    )
