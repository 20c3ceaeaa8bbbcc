"""Expected output of the jobs that load, replace and maintain indices."""

import math
import re
import zoneinfo
from collections import Counter
from datetime import UTC, datetime
from itertools import pairwise
from operator import itemgetter

import numpy as np

from tests.plain import formats
from tests.plain.formats import (
    FIELDS,
    encode_document,
    encode,
    encode_doc_id,
    select_fields,
    size,
)
from tests.plain.tables import event_time_sort_key, group_by, values

GENERATION_SUFFIX = "_20241201-020000"
GENERATION_PATTERN = re.compile(r"(.*)_[0-9]{8}-[0-9]{6}", re.DOTALL)


def _apply_writes(existing_docs, writes):
    """Upsert (doc_id, doc) pairs and return (doc_id, doc, outcome) for every document."""
    merged = {doc_id: (doc_id, doc, "kept") for doc_id, doc in existing_docs.items()}
    for i, (doc_id, doc) in enumerate(writes):
        outcome = "overwritten" if doc_id in existing_docs else "created"
        merged[i if doc_id is None else doc_id] = doc_id, doc, outcome
    return list(merged.values())


def _writes(rows, **options):
    return [
        (encode_doc_id(row["id"]), encode_document(row, **options))
        for row in rows
        if not row.get("reason")
    ]


def table_insert_load(t):
    return _apply_writes(t.index("ledger"), _writes(t.rows))


def csv_insert_load(t):
    return _apply_writes(t.index("ledger"), _writes(t.csv))


def jsonl_insert_load(t):
    return _apply_writes(t.index("ledger"), _writes(t.jsonl, fill=True))


def unkeyed_insert_load(t):
    doc_counts = Counter(
        [*t.index("ledger").values(), *[row["doc"] for row in t.rows] * 2]
    )
    return [(doc, count, count) for doc, count in doc_counts.items()]


def jsonl_passthrough_load(t):
    stored = {}
    for i, line in enumerate(t.jsonl):
        doc = line["raw_line"].strip(" \t\r")
        parsed = formats.parse_json(doc)
        if isinstance(parsed, dict):
            doc_id = formats.as_text(parsed.get("id"))
            if doc_id is not None or parsed.get("id") is None:
                entry = (*values(line, "file_path", "line_no"), doc_id, doc)
                stored[i if doc_id is None else doc_id] = entry
    return stored.values()


def csv_first_replace_load(t):
    return [
        ("forms" + GENERATION_SUFFIX, doc)
        for _, doc in _writes(t.forms, zone="Asia/Tokyo")
    ]


def incremental_csv_load(t):
    paths = {line["file_path"] for line in t.csv_lines}
    initial_paths = {path for path in paths if path < "inbox/csv/2024-10-16"}
    loaded, n_stored = set(), 0
    for run_no, files in enumerate(
        [initial_paths, paths - initial_paths, set()], start=1
    ):
        errors = [line["reason"] for line in t.csv if line["file_path"] in files]
        n_valid = errors.count(None)
        loaded = loaded | files
        n_stored = n_stored + n_valid
        yield run_no, len(files), n_valid, len(errors) - n_valid, max(
            loaded, default=None
        ), n_stored


def upsert_latest_by_account(t):
    merged = {
        doc_id: (doc_id, doc, 0) for doc_id, doc in t.index("last_purchase").items()
    }
    by_account = group_by(t.rows, "account")
    unkeyed = [(None, row["doc"], 1) for row in by_account.pop(None, [])]
    for account, rows in by_account.items():
        merged[str(account)] = (
            str(account),
            max(rows, key=event_time_sort_key)["doc"],
            len(rows),
        )
    return [*merged.values(), *unkeyed]


def changed_documents_load(t):
    existing_docs = t.index("ledger")
    for doc_id, row in t.last_rows.items():
        if existing_docs.get(doc_id) != row["doc"]:
            yield doc_id, "changed" if doc_id in existing_docs else "new", row["doc"]


def daily_index_load(t):
    def get_index_name(timestamp):
        return (
            f"ledger-{timestamp.astimezone(UTC):%Y.%m.%d}"
            if timestamp
            else "ledger-undated"
        )

    routed = group_by(
        [{**row, "index": get_index_name(row["event_time"])} for row in t.rows], "index"
    )
    stored = {index: _apply_writes({}, _writes(rows)) for index, rows in routed.items()}
    n_indices_by_id = Counter(
        doc_id for docs in stored.values() for doc_id, _, _ in docs if doc_id
    )
    for index, docs in stored.items():
        n_shared_ids = sum(n_indices_by_id[doc_id] > 1 for doc_id, _, _ in docs)
        yield index, len(routed[index]), len(docs), sum(
            size(doc) for _, doc, _ in docs
        ), n_shared_ids


def multi_table_load(t):
    for name in ("customer", "supplier", "part", "orders", "lineitem", "events"):
        rows = [list(row.values()) for row in getattr(t, name)]
        n_non_null = sum(value is not None for row in rows for value in row)
        n_stored = len(rows) if name == "lineitem" else len({row[0] for row in rows})
        yield name, len(rows), n_non_null, n_stored


def nested_order_load(t):
    def nulls_first(line):
        return [
            (value is not None, value != value, value or 0) for value in line.values()
        ]

    customers = {
        row["c_custkey"]: select_fields(row, ("c_name", "c_mktsegment"))
        for row in t.customer
    }
    by_order = group_by(t.lineitem, "l_orderkey")
    for order in t.orders:
        line_items = by_order[order["o_orderkey"]]
        lines = [
            select_fields(line, ("l_linenumber", "l_partkey", "l_quantity"))
            for line in line_items
        ]
        doc = select_fields(order, ("o_orderkey", "o_orderdate", "o_totalprice"))
        doc.update(
            customer=customers.get(order["o_custkey"]),
            lines=sorted(lines, key=nulls_first),
        )
        yield str(order["o_orderkey"]), len(lines), encode(doc)


def enriched_purchase_load(t):
    holders = {
        row["account"]: {
            **select_fields(row, ("display_name", "tier")),
            "city": formats.get_nested_value(row, "address", "city"),
        }
        for row in t.accounts
    }
    for row in t.rows:
        holder = holders.get(row["account"])
        doc = encode({**select_fields(row, FIELDS), "holder": holder})
        yield f"{row['task_id']}-{row['row_no']}", holder is not None, doc


def account_summary_load(t):
    by_account = group_by(t.rows, "account")
    for account in t.accounts:
        rows = sorted(
            by_account[account["account"]], key=event_time_sort_key, reverse=True
        )
        latest = [
            select_fields(row, ("id", "event_time", "score")) for row in rows[:10]
        ]
        doc = {
            **select_fields(account, ("account", "display_name")),
            "n_purchases": len(rows),
        }
        yield str(account["account"]), encode({**doc, "latest": latest})


def long_text_load(t):
    labels = {row["doc_id"]: row for row in t.labels}
    encoded_rows = []
    for row in sorted(t.documents, key=itemgetter("doc_id")):
        labelled = {
            "quality": None,
            "toxic": None,
            **labels.get(row["doc_id"], {}),
            **row,
        }
        fields = ("doc_id", "text", "lang", "source", "quality", "toxic")
        doc = encode(select_fields(labelled, fields), fill=True)
        encoded_rows.append(
            {"doc_id": row["doc_id"], "shard": row["doc_id"] // 500, "doc": doc}
        )
    for shard, rows in group_by(encoded_rows, "shard").items():
        for batch_no, batch in enumerate(
            formats.cut(rows, lambda r: size(r["doc"]), 1000, 262_144)
        ):
            yield from ((row["doc_id"], shard, batch_no, row["doc"]) for row in batch)


def vector_load(t):
    for row in t.embeddings:
        vector = row["embedding"]
        floats = vector and [
            None if value is None else np.float32(value) for value in vector
        ]
        yield row["vec_id"], vector, row["label"], encode({**row, "embedding": floats})


def replace_load(t):
    for entry in t.index_catalog:
        if "storefront" not in entry["aliases"]:
            name = entry["index_name"]
            yield from ((name, False, *stored) for stored in t.index(name).items())
    for doc_id, doc, _ in _apply_writes({}, _writes(t.rows)):
        yield "storefront" + GENERATION_SUFFIX, True, doc_id, doc


def reindex_alias(t):
    latest_by_id = {}
    for entry in sorted(
        t.behind("storefront"), key=itemgetter("created_at", "index_name")
    ):
        name = entry["index_name"]
        latest_by_id.update(
            {doc_id: (name, doc) for doc_id, doc in t.index(name).items()}
        )
    for doc_id, (name, doc) in latest_by_id.items():
        error, row = formats.parse_document(doc)
        reindexed_doc = doc if error else encode_document(row, fill=True)
        yield doc_id, "storefront" + GENERATION_SUFFIX, name, not error, reindexed_doc


def table_refresh(t):
    for row in t.accounts:
        if row["is_active"]:
            generation = "account_view_20241201_030000"
            yield *values(row, "account", "display_name", "credit"), generation, 1


def _first_config_error(config, t):
    def is_invalid_name(name, suffix_bytes=0):
        if name in (None, "", ".", ".."):
            return True
        has_invalid_chars = (
            re.search(r'[ ,\\/*?"<>|#]|^[-_+]', name) or name != name.lower()
        )
        return has_invalid_chars or size(name) + suffix_bytes > 255

    version = re.match(r"([0-9]+)\.", config["server_version"] or "")
    is_replace = config["load_mode"] == "replace"
    zone = config["time_zone"]
    missing_credentials = None in (config["user_name"], config["password_ref"])
    errors = {
        "mode": config["load_mode"] not in (None, "insert", "replace"),
        "nodes": not config["nodes"],
        "auth": config["auth_method"]
        not in (None, "none", None if missing_credentials else "basic"),
        "version": not version,
        "index_name": is_invalid_name(config["index_name"], 16 * is_replace),
        "index_type": version
        and int(version[1]) < 8
        and config["index_type"] != "_doc"
        and is_invalid_name(config["index_type"]),
        "id_column": config["id_column"] not in (None, *FIELDS),
        "time_zone": zone is not None
        and not re.fullmatch("[+-][01][0-9]:[0-5][0-9]", zone)
        and zone not in zoneinfo.available_timezones(),
        "alias_clash": is_replace
        and config["index_name"] in group_by(t.index_catalog, "index_name"),
    }
    return next((error for error, applies in errors.items() if applies), None)


def load_config_validation(t):
    return [
        (config["config_id"], _first_config_error(config, t))
        for config in t.load_configs
    ]


def _resolve_load_config(config, t):
    """Return the target index, request path and (doc_id, doc) writes for a valid config."""
    target = config["index_name"] + (
        GENERATION_SUFFIX if config["load_mode"] == "replace" else ""
    )
    uses_mapping_types = int(config["server_version"].split(".")[0]) < 8
    path = (
        f"/{target}/{config['index_type']}/_bulk"
        if uses_mapping_types
        else f"/{target}/_bulk"
    )
    zone = config["time_zone"] or "UTC"
    fill_null = bool(config["fill_null"])
    ids = [encode_doc_id(row.get(config["id_column"]), zone) for row in t.rows]
    return (
        target,
        path,
        list(zip(ids, [encode_document(row, zone, fill_null) for row in t.rows])),
    )


def configured_loads(t):
    for config in t.load_configs:
        if error := _first_config_error(config, t):
            yield config["config_id"], error, None, None, None, None, None
            continue
        target, path, writes = _resolve_load_config(config, t)
        sizes = {id(row): size(doc) for row, (_, doc) in zip(t.rows, writes)}
        caps = {
            c: config[c] for c in ("bulk_actions", "bulk_size") if config[c] is not None
        }
        n_requests = len(t.batches(**caps, size_of=lambda row: sizes[id(row)]))
        n_stored = len(_apply_writes(t.index(target), writes))
        yield config["config_id"], None, path, len(writes), sum(
            sizes.values()
        ), n_requests, n_stored


def cluster_dry_run(t):
    for config in t.load_configs:
        if error := _first_config_error(config, t):
            yield config["config_id"], error, None, None, None, None, None
            continue
        _, path, writes = _resolve_load_config(config, t)
        sizes = [size(doc) for _, doc, _ in _apply_writes({}, writes)]
        n_superseded = len(writes) - len(sizes)
        yield config["config_id"], None, path, len(sizes), len(
            sizes
        ), n_superseded, sum(sizes)


def insert_with_retries(t):
    outcomes = {1: (3, 3000, "delivered"), 5: (1, 0, "refused"), 9: (1, 0, "not_found")}
    outcomes[7] = (8, sum(1000 * 2**retry for retry in range(7)), "exhausted")
    for task, batch_no, rows in t.batches(20, math.inf):
        is_idempotent = all(row["id"] is not None for row in rows)
        outcomes[3] = (
            (2, 1000, "delivered") if is_idempotent else (1, 0, "unsafe_timeout")
        )
        yield task, batch_no, len(rows), *outcomes.get(
            batch_no % 10, (1, 0, "delivered")
        )


def insert_with_item_failures(t):
    def is_indexable(row):
        return (
            math.isfinite(row["score"] or 0)
            and size(row["comment_text"] or "") <= 32_766
        )

    for task, rows in group_by(t.rows, "task_id").items():
        valid = list(filter(is_indexable, rows))
        n_resent = sum(row["flg"] is False for row in valid)
        yield task, len(rows), n_resent, len(rows) - len(valid), len(valid), len(
            valid
        ) == len(rows)


def insert_restart_after_stop(t):
    n_keyed_by_task = Counter(row["task_id"] for row in t.last_rows.values())
    for task, rows in group_by(t.rows, "task_id").items():
        first_run_rows = rows[: len(rows) // 2 // 100 * 100]
        n_unkeyed = sum(row["id"] is None for row in first_run_rows + rows)
        yield task, len(first_run_rows), len(rows), n_keyed_by_task[task], n_unkeyed


def replace_restart_after_failure(t):
    for entry in t.index_catalog:
        name = entry["index_name"]
        has_alias = "storefront" in entry["aliases"]
        yield 1, name, has_alias, len(t.index(name))
        if not has_alias:
            yield 2, name, False, len(t.index(name))
    yield 2, "storefront_20241201-030000", True, len(_apply_writes({}, _writes(t.rows)))


def replace_guards(t):
    n_docs = {
        entry["index_name"]: len(t.index(entry["index_name"]))
        for entry in t.index_catalog
    }
    runs = [
        ("storefront", "published", len(t.rows)),
        ("storefront", "generation_exists", len(t.rows)),
        ("ledger", "alias_clash", n_docs["ledger"]),
        ("outlet", "published", 0),
        ("wholesale", "snapshot_timeout", len(t.rows)),
    ]
    for run_no, (name, outcome, n_visible) in enumerate(runs, start=1):
        if outcome in ("published", "snapshot_timeout"):
            n_docs[name + GENERATION_SUFFIX] = n_visible
        if outcome == "published":
            for entry in t.behind(name):
                n_docs.pop(entry["index_name"], None)
        yield run_no, outcome, n_visible, len(n_docs), sum(n_docs.values())


def index_read_back(t):
    for stored in t.index_docs:
        error, row = formats.parse_document(stored["doc"])
        yield stored["index_name"], stored["doc_id"], not error, *row.values()


def source_index_reconciliation(t):
    def values_match(source, indexed):
        if isinstance(source, datetime):
            source = source.replace(microsecond=source.microsecond // 1000 * 1000)
        return source == indexed or (source != source and indexed != indexed)

    stored = t.index("ledger")
    yield from (
        (doc_id, "extra", None) for doc_id in stored.keys() - t.last_rows.keys()
    )
    yield from (
        (doc_id, "missing", None) for doc_id in t.last_rows.keys() - stored.keys()
    )
    for doc_id in stored.keys() & t.last_rows.keys():
        error, parsed = formats.parse_document(stored[doc_id])
        mismatches = [
            name
            for name in FIELDS
            if not values_match(t.last_rows[doc_id][name], parsed[name])
        ]
        if error:
            yield doc_id, "unreadable", None
        else:
            yield doc_id, "different" if mismatches else "equal", ",".join(
                mismatches
            ) or None


def generation_diff(t):
    matches = [
        GENERATION_PATTERN.fullmatch(entry["index_name"]) for entry in t.index_catalog
    ]
    generations = [{"base": match[1], "name": match[0]} for match in matches if match]
    for group in group_by(generations, "base").values():
        for old_name, new_name in pairwise(sorted(entry["name"] for entry in group)):
            old_docs, new_docs = t.index(old_name), t.index(new_name)
            common_ids = old_docs.keys() & new_docs.keys()
            n_unchanged = sum(
                old_docs[doc_id] == new_docs[doc_id] for doc_id in common_ids
            )
            n_added = len(new_docs) - len(common_ids)
            n_removed = len(old_docs) - len(common_ids)
            yield new_name, old_name, n_added, n_removed, len(
                common_ids
            ) - n_unchanged, n_unchanged


def duplicate_document_cleanup(t):
    for (index, _), rows in group_by(t.index_docs, "index_name", "doc").items():
        retained_id, *duplicate_ids = sorted(row["doc_id"] for row in rows)
        yield from ((index, doc_id, retained_id) for doc_id in duplicate_ids)


def orphan_generation_cleanup(t):
    for entry in t.index_catalog:
        name = entry["index_name"]
        docs = t.index(entry["index_name"]).values()
        statuses = {
            "plain": not GENERATION_PATTERN.fullmatch(name),
            "live": entry["aliases"],
            "recent": entry["created_at"] > datetime(2024, 11, 30, 2, tzinfo=UTC),
            "dropped": True,
        }
        status = next(status for status, applies in statuses.items() if applies)
        yield name, status, len(docs), sum(map(size, docs))


def stream_keyed_load(t):
    stored = {}
    for row in sorted(t.rows, key=event_time_sort_key):
        doc_id = encode_doc_id(row["id"]) or f"row-{row['task_id']}-{row['row_no']}"
        stored[doc_id] = doc_id, *values(row, "task_id", "row_no", "doc")
    return stored.values()


def stream_jsonl_append(t):
    for line in t.jsonl:
        payload = (
            line["raw_line"] if line["reason"] else encode_document(line, fill=True)
        )
        yield *values(line, "file_path", "line_no", "reason"), payload


def stream_bulk_requests(t):
    """Yield each row's bulk request assignment, assuming all arrive in the first micro-batch."""
    for _, batch_no, rows in t.batches():
        for pos, row in enumerate(rows):
            yield *values(row, "task_id", "row_no", "doc_bytes"), 0, batch_no, pos
