"""Expected output of the jobs that process logs from previous loads."""

from collections import Counter
from datetime import UTC, timedelta
from operator import itemgetter

from tests.plain.formats import (
    INVALID_JSON,
    as_long,
    as_string,
    as_text,
    get_nested_value,
    parse_json,
)
from tests.plain.tables import group_by, values


def _reports_by_run(t):
    """Deduplicate task reports and group them by run."""
    distinct = {values(row, "run_id", "task_no"): row for row in t.task_reports}
    return group_by(distinct.values(), "run_id")


def _attempts_by_request(t):
    """Deduplicate attempts and group them by request, sorted by attempt number."""
    distinct = {values(row, "request_id", "attempt_no"): row for row in t.bulk_attempts}
    return group_by(
        sorted(distinct.values(), key=itemgetter("attempt_no")), "request_id"
    )


def _is_success(status):
    return status is not None and 200 <= status <= 299


def _is_rejected(status):
    return status is not None and status >= 400 and status != 429


def _response_items(attempts):
    if not attempts or not _is_success(attempts[-1]["http_status"]):
        return []
    items = get_nested_value(parse_json(attempts[-1]["reply"]), "items")
    return items if isinstance(items, list) else []


def _item_status(item):
    return as_long(get_nested_value(item, "index", "status"))


def _documents(request):
    """Parse a bulk request into (position, index, doc_id, doc) tuples."""
    lines = request["body"].split("\n")[:-1]
    index = next(filter(None, request["url_path"].split("/")), None)
    return [
        (pos, index, as_text(get_nested_value(parse_json(action), "index", "_id")), doc)
        for pos, (action, doc) in enumerate(zip(lines[0::2], lines[1::2]))
    ]


def run_totals(t):
    reports = _reports_by_run(t)
    for run in t.load_runs:
        counts = [report["inserted"] for report in reports[run["run_id"]]]
        total = sum(filter(None, counts))
        yield run["run_id"], run["index_name"], len(counts), counts.count(None), total


def captured_documents(t):
    return [
        (r["request_id"], *document)
        for r in t.bulk_requests
        for document in _documents(r)
    ]


def delivery_outcomes(t):
    attempts = _attempts_by_request(t)
    runs = {run["run_id"]: run for run in t.load_runs}
    for request in t.bulk_requests:
        request_attempts, run = attempts[request["request_id"]], runs.get(
            request["run_id"], {}
        )
        if not request_attempts:
            yield request["request_id"], 0, "unsent", None
            continue
        status, attempt_no, body = values(
            request_attempts[-1], "http_status", "attempt_no", "reply"
        )
        max_retries = (
            7 if run.get("maximum_retries") is None else run["maximum_retries"]
        )
        outcomes = {
            "delivered": _is_success(status) and parse_json(body) is not INVALID_JSON,
            "bad_reply": _is_success(status),
            "not_found": status == 404,
            "refused": _is_rejected(status) and status < 500,
            "unsafe_timeout": status is None and run.get("id_column") is None,
            "exhausted": attempt_no > max_retries,
            "pending": True,
        }
        outcome = next(outcome for outcome, applies in outcomes.items() if applies)
        backoff_ms = (
            min(1000 * 2 ** (max(attempt_no, 1) - 1), 120_000)
            if outcome == "pending"
            else None
        )
        yield request["request_id"], len(request_attempts), outcome, backoff_ms


def restart_documents(t):
    pending_request_ids = {
        row[0] for row in delivery_outcomes(t) if row[2] in ("unsent", "pending")
    }
    attempts = _attempts_by_request(t)
    pending_docs = {}
    for request in sorted(t.bulk_requests, key=itemgetter("created_at", "request_id")):
        request_id = request["request_id"]
        documents = _documents(request)
        for (_, index, _, _), item in zip(
            documents, _response_items(attempts[request_id])
        ):
            if _is_success(_item_status(item)):
                pending_docs.pop(
                    (index, as_string(get_nested_value(item, "index", "_id"))), None
                )
        for pos, index, doc_id, doc in documents:
            if request_id in pending_request_ids and index is not None:
                key = (request_id, pos) if doc_id is None else (index, doc_id)
                pending_docs[key] = request_id, pos, index, doc_id, doc
    return pending_docs.values()


def dead_letter_documents(t):
    attempts = _attempts_by_request(t)
    for request in t.bulk_requests:
        items = _response_items(attempts[request["request_id"]])
        for (pos, index, doc_id, doc), item in zip(_documents(request), items):
            if _is_rejected(_item_status(item)):
                error = as_text(get_nested_value(item, "index", "error", "type"))
                yield request["request_id"], pos, index, doc_id, _item_status(
                    item
                ), error, doc


def replay_captured_requests(t):
    attempts, writes = _attempts_by_request(t), []
    for request in t.bulk_requests:
        request_attempts = attempts[request["request_id"]]
        for (pos, index, _, doc), item in zip(
            _documents(request), _response_items(request_attempts)
        ):
            doc_id = as_string(get_nested_value(item, "index", "_id"))
            if _is_success(_item_status(item)) and doc_id is not None:
                sort_key = request_attempts[-1]["sent_at"], request["request_id"], pos
                writes.append(
                    {"index": index, "doc_id": doc_id, "rank": sort_key, "doc": doc}
                )
    for key, doc_writes in group_by(writes, "index", "doc_id").items():
        yield *key, max(doc_writes, key=itemgetter("rank"))["doc"], len(doc_writes)


def sent_versus_accepted(t):
    reports = _reports_by_run(t)
    attempts = _attempts_by_request(t)
    requests = group_by(t.bulk_requests, "run_id")
    for run in t.load_runs:
        run_requests = requests[run["run_id"]]
        reported = sum(report["inserted"] or 0 for report in reports[run["run_id"]])
        sent = sum(len(_documents(r)) for r in run_requests if r["resend_of"] is None)
        statuses = [
            _item_status(item)
            for r in run_requests
            for item in _response_items(attempts[r["request_id"]])
        ]
        accepted = sum(map(_is_success, statuses))
        rejected = sum(map(_is_rejected, statuses))
        yield run[
            "run_id"
        ], reported, sent, accepted, rejected, sent - accepted - rejected


def timeout_duplicate_risk(t):
    attempts = _attempts_by_request(t)
    for request in t.bulk_requests:
        retried_attempts = attempts[request["request_id"]][:-1]
        timeouts = sum(attempt["http_status"] is None for attempt in retried_attempts)
        n_unkeyed = sum(doc_id is None for _, _, doc_id, _ in _documents(request))
        if timeouts and n_unkeyed:
            yield request["request_id"], request[
                "run_id"
            ], timeouts, n_unkeyed, timeouts * n_unkeyed


def resend_chain_outcomes(t):
    attempts = _attempts_by_request(t)
    resends = group_by(t.bulk_requests, "resend_of")

    def get_statuses(request_id):
        return [_item_status(item) for item in _response_items(attempts[request_id])]

    def follow_resend_chain(request_id, pos):
        n_resends, status = 0, 429
        while status == 429 and resends.get(request_id):
            pos = get_statuses(request_id)[:pos].count(429)
            request_id = min(resend["request_id"] for resend in resends[request_id])
            n_resends = n_resends + 1
            status = dict(enumerate(get_statuses(request_id))).get(pos)
        return n_resends, request_id, status

    for original in resends[None]:
        for pos, status in enumerate(get_statuses(original["request_id"])):
            if status == 429:
                yield original["request_id"], pos, *follow_resend_chain(
                    original["request_id"], pos
                )


def stream_run_totals(t):
    for run_id, reports in _reports_by_run(t).items():
        finished_at = max(
            filter(None, (report["finished_at"] for report in reports)), default=None
        )
        yield run_id, len(reports), sum(
            report["inserted"] or 0 for report in reports
        ), finished_at


def stream_node_health(t):
    attempts = [
        {
            **attempt,
            "node": (
                "unknown"
                if attempt["node_address"] is None
                else attempt["node_address"]
            ),
            "hour": attempt["sent_at"]
            .astimezone(UTC)
            .replace(minute=0, second=0, microsecond=0),
        }
        for request_attempts in _attempts_by_request(t).values()
        for attempt in request_attempts
    ]
    for key, group in group_by(attempts, "node", "hour").items():
        statuses = [attempt["http_status"] for attempt in group]
        status_classes = Counter(
            status // 100 for status in statuses if status is not None
        )
        latencies = [
            attempt["elapsed_ms"]
            for attempt in group
            if attempt["elapsed_ms"] is not None
        ]
        counts = (
            status_classes[2],
            statuses.count(429),
            status_classes[5],
            statuses.count(None),
        )
        yield *key, len(group), *counts, max(latencies, default=None)


def stream_unacknowledged_requests(t):
    attempts = _attempts_by_request(t)
    for request in t.bulk_requests:
        delays = [
            attempt["sent_at"] - request["created_at"]
            for attempt in attempts[request["request_id"]]
            if _is_success(attempt["http_status"])
        ]
        if not any(timedelta(0) <= delay <= timedelta(minutes=1) for delay in delays):
            yield values(request, "request_id", "run_id", "created_at")
