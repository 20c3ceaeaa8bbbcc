"""Edge-case test tables. All data is synthetic, including the malformed text."""

import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import cycle

import pyarrow as pa
import pyarrow.parquet as pq

from tests.plain.formats import encode_document

NAN, INF = float("nan"), float("inf")
START = datetime(2024, 9, 3, 7, 5, 9, 120_000, tzinfo=UTC)

IDS = [None, 0, 0, 0, -5, 2**63 - 1, -(2**63), *range(1, 30)]
ACCOUNTS = [None, 7, 7, 7, 7, 1, 2, 3, 4, 999, -1]
TIMES = [
    None,
    START,
    START + timedelta(microseconds=999),
    datetime(2024, 9, 3, 23, 59, 59, 999_999, tzinfo=UTC),
    datetime(2024, 9, 4, tzinfo=UTC),
    datetime(2024, 11, 3, 5, 30, tzinfo=UTC),
    datetime(2024, 11, 3, 6, 30, tzinfo=UTC),
    datetime(1969, 12, 31, 23, 59, 59, 999_500, tzinfo=UTC),
]
NAIVE_TIMES = [
    None,
    datetime(2024, 3, 10, 2, 30),
    datetime(1969, 12, 31, 23, 59, 59, 123_456),
]
SCORES = [
    None,
    0.0,
    -0.0,
    40.0,
    0.1 + 0.2,
    0.001,
    2.5e-4,
    1e7,
    -9999999.5,
    1e300,
    NAN,
    INF,
    -INF,
]
# Values for which some Java versions print more digits than are needed.
VERBOSE_REPR_DOUBLES = [
    2e23,
    -8.41e21,
    2.0**-44,
    2.82879384806159e17,
    1.804504744093843e16,
]
VERBOSE_REPR_FLOATS = [33612952.0, 1e11, 2.0**-37, -1.131327e18]
TEXTS = [
    *(
        None,
        "",
        " ",
        "null",
        "plain",
        "2024-09-03 07:05:09",
        '"score":1.9999999999999998E23,',
    ),
    *(
        'a "quote", a \\ and a /',
        "line\nbreak\r\ttab",
        "\x00\x1b\x7f\b\f",
        "é日本語😀\u2028\x85",
    ),
]
JSON_VALUES = [
    *(
        None,
        None,
        "",
        " ",
        "null",
        "true",
        " 1.50 ",
        "-0",
        "1e400",
        "9" * 50,
        '"text"',
        "[]",
        "{}",
    ),
    *('{"channel":"web"}', '{ "channel" :\n"a \\"b\\" \\u00e9" }'),
    *('{"channel":7}', '{"Channel":"x"}'),
    *(
        '{"channel":null,"a":[null,{"b":null}]}',
        '[{"channel":"web"}]',
        '{"channel":{"x":"y"}}',
    ),
    *(
        '{"a":1,"a":2}',
        '[{"b":{"a":1,"\\u0061":2}}]',
        '{"a":1} x',
        '{"a":1}{"b":2}',
        "1,2",
        "1 2",
    ),
    *(
        "{'a':1}",
        '{"a":NaN}',
        "NaN",
        '{"a":01}',
        '{"a":1,}',
        '"open',
        '{"a":"tab\there"}',
        "tru",
    ),
]

CSV_HEADER = "id,account,event_time,purchase,flg,score,comment_text"
VALID_CELLS = ["1", "7", "2024-09-03 07:05:09", "20240903", "1", "12.5", "fine"]
EDGE_CASE_CELLS = [
    [
        "",
        '""',
        '"2"',
        "007",
        "-0",
        " 1",
        "1 ",
        "+1",
        "1.0",
        "one",
        "١",
        str(2**63),
        str(-(2**63)),
    ],
    ["", str(2**63 - 1), "0" * 30 + "7", "-", "1e3"],
    [
        *("", "2024-02-29 00:00:00", "2023-02-29 00:00:00", "2024-09-03 24:00:00"),
        *(
            "2024-09-03 07:05:60",
            "2024-9-3 07:05:09",
            "2024-09-03T07:05:09",
            "2024-09-03",
        ),
        *("2024-09-03 07:05:09 ", "0000-01-01 00:00:00", "2024-03-10 02:30:00"),
        *("1582-10-10 00:00:00", "0001-01-01 12:00:00", "9999-12-31 12:00:00"),
    ],
    ["", "20240931", "2024093", "202409031", "+2024093", "2024-09-03"],
    ["", "0", '"0"', "true", "2", "01"],
    [
        "",
        "-0.0",
        "1e3",
        "1E-2",
        "2e+2",
        "1e999",
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        " 1",
        "1,5",
    ],
    [
        *(
            "",
            '""',
            '""""',
            '" "',
            " padded ",
            '"a,b"',
            '"say ""hi"""',
            "back\\",
            '"back\\"',
            "é😀",
        ),
        *(
            '"open',
            'in"side',
            '"closed"late',
            ' "late"',
            '"',
            "cr\r",
            "a\u2028b",
            "x" * 40_000,
        ),
        '"' + 'a""' * 20_000 + '"',
    ],
]
JSON_LINES = [
    *(
        "",
        " \t\r",
        "{}",
        " {} \r",
        "[]",
        "null",
        "7",
        '"text"',
        '[{"id":1}]',
        "\ufeff{}",
        "\x0b",
    ),
    '{"id": 1, "account": 7, "event_time": "2024-09-03 07:05:09", "purchase": 20240903}',
    '{"comment_text": "\\u00e9\\ud83d\\ude00\\n\\/", "score": 7.80, "flg": true, "id": 1}\r',
    *(
        '{"id":2,"id":3}',
        '{"id":"x","id":4}',
        '{"id":4,"id":null}',
        '{"ID":5,"\\u0069d":6}',
    ),
    *('{"id":"7"}', '{"id":""}', '{"id":7.0}', '{"id":7e0}', '{"id":-0}'),
    *('{"id":true}', '{"id":[7]}', '{"purchase":false}', '{"a":[1,]}'),
    *(f'{{"id":{2**63 - 1}}}', f'{{"id":{2**63}}}', f'{{"purchase":{"9" * 60}}}'),
    *(
        '{"id":{"a":1,"a":2}}',
        '{"flg":"true"}',
        '{"flg":1}',
        '{"score":"1.5"}',
        '{"score":"NaN"}',
    ),
    *('{"score":3}', '{"score":-2.5E-4}', '{"score":NaN}', '{"purchase":1.5}'),
    *(
        '{"comment_text":""}',
        '{"comment_text":"7:"}',
        '{"comment_text":":"}',
        '{"event_time":-0}',
    ),
    *(
        '{"id":8} x',
        '{"id":8}{"id":9}',
        '{"id":8},"a":2',
        '{"id":8}],"a":[{}',
        '{"id":8},{"id":9}',
    ),
    *(
        '{"id":8},{"marker":true}]}',
        '{"id":8,}',
        "{'id':8}",
        "{id:8}",
        "{8:9}",
        '{"id":08}',
    ),
    *(
        '{"id":8',
        '{"id":8,"comment_text":"cut',
        '{"a":"\\q"}',
        '{"a":"\t"}',
        '{"a":1.}',
    ),
    '{"id":9,"attrs":{"a.b":1,"a":{"b":"x","c":[[1.5,null],[],{"d":{}}]},"":true,"id":"inner"}}',
    '{"attrs":{"a":1,"a":"last"},"marker":true,"corrupt":"no","pair":[1,2]}',
    json.dumps({"id": 10, "comment_text": 'a"\\' * 20_000}),
]
STORED_DOCS = [
    *(
        "{}",
        "",
        "not json",
        "[]",
        '{"id":1} x',
        '{"id":"1"}',
        '{"id":1.0}',
        '{"comment_text":5}',
    ),
    '{ "flg" : null, "extra" : {"id": "x"}, "id" : 3, "id" : 4, "score" : "-Infinity" }',
    '{"event_time":"2024-09-03T16:05:09.120+0900","purchase":"2024-09-02T20:30:00.000-0330"}',
    '{"event_time":"2024-09-03T07:05:09.120-0030","score":12}',
    *(
        '{"event_time":"2024-09-03T07:05:09Z"}',
        '{"event_time":"2024-02-30T07:05:09.120+0000"}',
    ),
    *('{"event_time":"2024-09-03T24:00:00.000+0000"}', '{"purchase":"2024-09-03"}'),
    *(
        '{"event_time":"2024-09-03T07:05:09.120+0060"}',
        '{"score":"nan"}',
        '{"score":"NaN"}',
    ),
]


def make_edge_case_tables():
    """Return edge-case rows for every job input table, keyed by table name."""
    rng = random.Random(7)
    purchases = _make_purchases(rng)
    return {
        "purchases": purchases,
        "accounts": _make_accounts(rng),
        "load_configs": _make_configs(),
        **_files(),
        **_make_index_tables(rng, purchases),
        **_make_log_tables(rng),
        **_make_warehouse_tables(rng),
    }


def write_tables(output_dir, schema_dir, tables):
    """Write tables to Parquet in random row order, using the schemas in ``schema_dir``."""
    for name, rows in tables.items():
        fields = pq.read_schema(f"{schema_dir}/{name}.parquet")
        schema = pa.schema([field.with_nullable(True) for field in fields])
        shuffled = random.Random(name).sample(rows, len(rows))
        pq.write_table(
            pa.Table.from_pylist(shuffled, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _random_row(rng, **choices):
    return {name: rng.choice(options) for name, options in choices.items()}


def _make_purchases(rng):
    row_numbers = {
        -3: [5],
        1: range(430),
        2: range(-40, 10**12, 4 * 10**9),
        10: range(3),
        5000: range(40),
    }
    attrs = cycle(JSON_VALUES)
    choices = {"id": IDS, "account": ACCOUNTS, "event_time": TIMES, "purchase": TIMES}
    choices.update(
        flg=[None, True, False], score=SCORES + VERBOSE_REPR_DOUBLES, comment_text=TEXTS
    )
    rows = [
        {
            "task_id": task_id,
            "row_no": row_no,
            "attrs": next(attrs),
            **_random_row(rng, **choices),
        }
        for task_id, numbers in row_numbers.items()
        for row_no in numbers
    ]
    rows[0].update(dict.fromkeys(choices))
    for row, length in zip(rows[100:], (16_383, 16_384, 1_400_000, 1_400_000, 9_000)):
        row["comment_text"] = "é" * length
    return rows


def _make_accounts(rng):
    addresses = [None, {}, {"city": "Tōkyō", "postcode": 7}]
    addresses += [{"moved_at": timestamp} for timestamp in NAIVE_TIMES]
    choices = {
        "display_name": TEXTS,
        "tier": [None, -1, 3],
        "logins": [None, 2**31 - 1],
        "is_active": [None, True, False],
        "rating": [None, 4.1, 0.0, 1e-4, NAN, -INF, *VERBOSE_REPR_FLOATS],
        "credit": [None, Decimal("1.50"), Decimal("0.00"), Decimal("-9999999999.99")],
        "opened_on": [None, date(1999, 12, 31)],
        "seen_at": NAIVE_TIMES,
        "badge": [None, b"", b"\xff", bytes(range(200))],
        "address": addresses,
        "tags": [None, [], ["a", None, "a"]],
    }
    rows = [
        {"account": account, **_random_row(rng, **choices)} for account in range(2, 60)
    ]
    return [{"account": 1}, *rows]


def _files():
    records = [
        ",".join([*VALID_CELLS[:col_idx], cell, *VALID_CELLS[col_idx + 1 :]])
        for col_idx, cells in enumerate(EDGE_CASE_CELLS)
        for cell in cells
    ]
    records += [
        "",
        " ",
        ",,,,,,",
        ",,,,,",
        ",,,,,,,",
        CSV_HEADER,
        '"1","7","","","","",""',
    ]
    quote_balanced = [record for record in records if record.count('"') % 2 == 0]
    csv = {
        "inbox/csv/2024-09-01/a.csv": ["\ufeff" + CSV_HEADER, *records],
        "inbox/csv/2024-10-16/a.csv": [line + "\r" for line in (CSV_HEADER, *records)],
        "inbox/csv/2024-10-16/é.csv": ["\ufeff" + CSV_HEADER, *records],
        "inbox/csv/2024-10-17/swapped.csv": ["\ufeff" + CSV_HEADER, *reversed(records)],
        "inbox/csv/2024-09-02/header.csv": [CSV_HEADER],
        "inbox/csv/2024-11-30/header.csv": [CSV_HEADER],
    }
    jsonl = {
        "feed/B.jsonl": JSON_LINES,
        "feed/a.jsonl": JSON_LINES,
        "feed/blank.jsonl": [""],
    }
    multiline_record = '2,7,,,0,,"first\r\nsecond\n\n""third""\r"'
    texts = [
        *(
            "",
            "\n",
            CSV_HEADER,
            CSV_HEADER + "\r\n",
            "\n1,,,,,,",
            '"head\ner"\n1,,,,,,\n',
        ),
        "\n".join([CSV_HEADER, multiline_record, *quote_balanced]),
        "\r\n".join([CSV_HEADER, *quote_balanced, multiline_record, ""]),
        "\n".join([CSV_HEADER, *records]),
        "\n".join([CSV_HEADER, multiline_record, '3,,,,,,"never closed\n4,,,,,,\n']),
    ]
    return {
        "csv_lines": _make_lines(csv),
        "json_lines": _make_lines(jsonl),
        "csv_files": [
            {"file_path": f"forms/{i}.csv", "file_text": t} for i, t in enumerate(texts)
        ],
    }


def _make_lines(files):
    return [
        {"file_path": path, "line_no": line_no, "raw_line": line}
        for path, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def _make_index_tables(rng, purchases):
    one_day_ago = datetime(2024, 11, 30, 2, tzinfo=UTC)
    catalog = [
        ("ledger", [], START),
        ("last_purchase", [], START),
        ("kiosk_2024", ["finance", "storefront"], START),
        (
            "storefront_20241110-020000",
            ["storefront"],
            START + timedelta(microseconds=1),
        ),
        ("storefront_20241117-020000", [], one_day_ago),
        ("storefront_20241118-020000", [], one_day_ago + timedelta(microseconds=1)),
        ("storefront_20241124-020000", ["storefront"], START),
        ("storefront_eu_20241120-020000", [], START),
        ("outlet_20241005-031500", ["outlet"], START),
        ("outlet_20241006-031500", [], START),
        ("café_20241128-120000", ["wholesale"], START),
    ]
    latest_by_id = {str(row["id"]): row for row in purchases if row["id"] is not None}
    docs = []
    for name in [
        *[name for name, _, _ in catalog if name != "outlet_20241006-031500"],
        "unlisted",
    ]:
        for doc_id in rng.sample(
            [*latest_by_id, "", "007", "Z", "é", "😀", "\uffff"], 28
        ):
            row = latest_by_id.get(doc_id, purchases[1])
            encoded_docs = [
                encode_document(row),
                encode_document(row, "Asia/Tokyo", fill=True),
            ]
            doc = rng.choice(encoded_docs if rng.random() < 0.5 else STORED_DOCS)
            docs.append({"index_name": name, "doc_id": doc_id, "doc": doc})
    docs += [
        {"index_name": "kiosk_2024", "doc_id": f"odd-{i}", "doc": doc}
        for i, doc in enumerate(STORED_DOCS)
    ]
    columns = ("index_name", "aliases", "created_at")
    return {
        "index_catalog": [dict(zip(columns, entry)) for entry in catalog],
        "index_docs": docs,
    }


def _make_configs():
    nodes = [{"host": "node.invalid", "port": None}]
    base_config = {"nodes": nodes, "server_version": "8.1.0", "index_name": "ledger"}
    overrides = [
        {"id_column": "score", "bulk_actions": 0},
        {
            "id_column": "event_time",
            "time_zone": "-03:30",
            "fill_null": True,
            "bulk_size": 900,
        },
        {
            "id_column": "comment_text",
            "index_name": "storefront",
            "index_type": "Ignored",
        },
        {"id_column": "flg", "index_name": "unlisted"},
        {"server_version": "07.", "index_type": "_doc"},
        {"load_mode": "replace", "index_name": "é" * 119 + "k"},
        {"load_mode": "replace", "index_name": "finance", "server_version": "10.0"},
        {"load_mode": "replace", "index_name": "é" * 120},
        {"load_mode": "replace"},
        *({"load_mode": mode, "nodes": []} for mode in ("", "Insert", "insert")),
        *({"auth_method": method, "user_name": ""} for method in ("", "basic")),
        *({"server_version": version} for version in (None, "8", "v8.1", "٨.1", "7.0")),
        *({"index_name": name} for name in (None, ".", "a\\b", "-a", "İ", "k" * 256)),
        *(
            {"time_zone": zone}
            for zone in ("", "utc", "JST", "+5:30", "../UTC", "Asia")
        ),
        *({"id_column": name} for name in ("", "attrs", "task_id")),
    ]
    return [
        {"config_id": i, **base_config, **override}
        for i, override in enumerate(overrides)
    ]


def _make_log_tables(rng):
    actions = [
        *(
            '{"index":{"_id":7}}',
            '{ "index" : { "_id" : "7" } }',
            '{"index":{"_id":"\\u00e9"}}',
        ),
        *(
            '{"index" : {}}',
            '{"index":{"_id":7.5}}',
            '{"index":{"_id":7}} x',
            '{"index":7}',
            "",
        ),
    ]
    items = [
        *(
            {"index": {"_id": doc_id, "status": 201}}
            for doc_id in ("7", "8", "", 9, None)
        ),
        *[{"index": {"_id": "7", "status": 429, "error": {"type": "queue_full"}}}] * 4,
        *(
            {"index": {"status": 400, "error": error}}
            for error in ({"type": "unfit"}, {}, "text")
        ),
        *(
            {"index": {"status": 503}},
            {"index": {"status": "400"}},
            {"index": 5},
            None,
            "x",
            [],
        ),
    ]
    malformed_bodies = [
        None,
        "",
        "<html>",
        "null",
        "[]",
        "{}",
        '{"items":{}}',
        '{"items":[]} x',
    ]
    delays = [
        timedelta(seconds=s)
        for s in (-1e-6, 0, 30, 59.5, 60, 60.000001, 3_600, 400_000)
    ]
    nodes = [None, "unknown", "A", "a"]
    requests, attempts = [], []

    def add_request(request_id, resend_of, responses):
        body = "".join(
            f'{rng.choice(actions)}\n{{"n":{rng.random()}}}\r\n' for _ in range(4)
        )
        created_at = START + timedelta(seconds=rng.choice([0, 50.88, 3_000]))
        choices = {
            "run_id": [1, 1, 2, 3, 99],
            "url_path": ["/ledger/_bulk", "//ledger/type/_bulk", "other", "/"],
            "body": [body, body, body, body[:-1], body[: len(body) // 2], ""],
        }
        keys = {"request_id": request_id, "task_no": 0, "resend_of": resend_of}
        requests.append(
            {**keys, "created_at": created_at, **_random_row(rng, **choices)}
        )
        attempt_numbers = sorted(rng.sample([0, 1, 2, 3, 8, 90], len(responses)))
        for attempt_no, (status, response_body) in zip(attempt_numbers, responses):
            attempt = {
                "request_id": request_id,
                "attempt_no": attempt_no,
                "reply": response_body,
            }
            attempt.update(http_status=status, sent_at=created_at + rng.choice(delays))
            attempt.update(_random_row(rng, node_address=nodes, elapsed_ms=[None, 5]))
            attempts.extend([attempt] * rng.choice([1, 1, 2]))

    def make_random_response():
        valid_body = json.dumps(
            {"errors": False, "items": rng.choices(items, k=rng.randrange(6))}
        )
        status = rng.choice([200] * 8 + [299, 302, 400, 404, 429, 503, None, None])
        return status, (
            valid_body if rng.random() < 0.8 else rng.choice(malformed_bodies)
        )

    def make_responses(*codes):
        return [
            (
                200,
                json.dumps({"items": [{"index": {"status": code}} for code in codes]}),
            )
        ]

    for request_id in range(200):
        resend_of = rng.choice([None, rng.randrange(210)])
        add_request(
            request_id,
            resend_of,
            [make_random_response() for _ in range(rng.randrange(4))],
        )
    add_request(300, None, make_responses(201, 429, 429, 429))
    for request_id in range(301, 312):
        add_request(request_id, request_id - 1, make_responses(429, 429))
    add_request(312, 311, make_responses(400, 201))
    for request_id, resend_of in ((400, 401), (401, 400), (402, 402), (500, None)):
        add_request(request_id, resend_of, make_responses(429))
    requests.pop()

    run = {"load_mode": "insert", "index_name": "ledger", "started_at": START}
    runs = [
        {**run, "run_id": run_id, "id_column": id_column, "maximum_retries": retries}
        for run_id, id_column, retries in (
            (1, "id", None),
            (2, None, 0),
            (3, "", 99),
            (4, None, 1),
        )
    ]
    reports = [
        {
            "run_id": run_id,
            "task_no": task_no,
            "inserted": inserted,
            "finished_at": finished_at,
        }
        for run_id, task_no, inserted, finished_at in (
            *[(1, 0, 5, START)] * 3,
            *(
                (1, 1, 5, TIMES[4]),
                (1, 2, None, None),
                (2, 0, None, None),
                (99, 0, 8, START),
            ),
        )
    ]
    return {
        "load_runs": runs,
        "task_reports": reports,
        "bulk_requests": requests,
        "bulk_attempts": attempts,
    }


def _make_warehouse_tables(rng):
    amounts = SCORES + VERBOSE_REPR_DOUBLES
    order = {
        "o_custkey": [None, 1, 2, 77],
        "o_totalprice": amounts,
        "o_orderdate": NAIVE_TIMES,
    }
    line = {
        "l_orderkey": [1, 1, 2, 3, 77],
        "l_linenumber": [None, 1, 2],
        "l_partkey": [None, 5],
    }
    line["l_quantity"] = [None, 1.0, -2.0, 2e23, INF]
    line_items = [_random_row(rng, **line) for _ in range(40)]
    doc_ids = [-501, -500, -1, *range(495, 505), 10**15]
    texts = cycle([*TEXTS, *["語" * 50_000] * 6])
    vectors = [
        None,
        [],
        [None, 0.1, -0.0, NAN, INF, -INF],
        [3.4e38, 1e-30, *VERBOSE_REPR_FLOATS],
    ]
    return {
        "customer": [
            {"c_custkey": 1, "c_name": 'A "B"', "c_mktsegment": ""},
            {"c_custkey": 2},
        ],
        "supplier": [],
        "part": [{"p_partkey": 1}],
        "orders": [
            {"o_orderkey": key, **_random_row(rng, **order)} for key in range(20)
        ],
        "lineitem": line_items + line_items[:5],
        "events": [
            {"event_id": n % 3, "ts": NAIVE_TIMES[n % 2], "props": "{"}
            for n in range(7)
        ],
        "documents": [
            {"doc_id": key, "text": next(texts)} for key in [*doc_ids, *range(20)]
        ],
        "labels": [
            {"doc_id": 499, "quality": 1},
            {"doc_id": 77, "quality": 0, "toxic": 1},
        ],
        "embeddings": [
            {"vec_id": key, "embedding": vector, "label": key or None}
            for key, vector in enumerate(vectors)
        ],
    }
