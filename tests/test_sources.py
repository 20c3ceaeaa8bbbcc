"""Tests for reading CSV and JSON Lines files from disk. The malformed records are synthetic."""

import gzip
import random
from datetime import UTC, datetime
from functools import partial

import pytest
from pyspark.sql.functions import spark_partition_id

from docsink import (
    Field,
    IndexStore,
    LoadOptions,
    LoadRefused,
    RowOrder,
    quarantine_rejects,
    read_csv,
    read_jsonl,
)
from docsink.operators.census import profile_field_types
from docsink.plans.incremental import load_new_files
from docsink.sources import csv
from docsink.sources.csv import Dialect, parse_csv_lines
from docsink.sources.files import read_inbox, read_lines
from docsink.storage import JsonStateStore
from tests.helpers import assert_same_rows, get_physical_plan, collect_rows

FIELDS = [
    Field("id", "long"),
    Field("time", "timestamp", "yyyy-MM-dd HH:mm:ss"),
    Field("purchase", "timestamp", "yyyyMMdd"),
    Field("flg", "boolean"),
    Field("score", "double"),
]
DECIMAL_COMMA_LINE = "2,2015-01-27 19:01:23,20150127,0,234,56"
CSV_LINES = [
    "id,time,purchase,flg,score",
    "1,2015-01-27 19:23:49,20150127,1,123.45",
    DECIMAL_COMMA_LINE,
]


@pytest.fixture
def file_with(tmp_path):
    def write_file(text):
        (tmp_path / "input.txt").write_bytes(text.encode())
        return str(tmp_path / "input.txt")

    return write_file


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_csv_casts_fields_and_rejects_decimal_comma(
    spark, file_with, line_end, multiline
):
    parsed_df = read_csv(
        spark, file_with(line_end.join(CSV_LINES) + line_end), FIELDS, multiline
    )
    time = datetime(2015, 1, 27, 19, 23, 49, tzinfo=UTC)
    day = datetime(2015, 1, 27, tzinfo=UTC)
    assert [row[3:] for row in sorted(collect_rows(parsed_df))] == [
        (None, 1, time, day, True, 123.45),
        ("field_count", None, None, None, None, None),
    ]


def test_large_multiline_csv_is_cast_across_multiple_partitions(
    spark, file_with, settings
):
    settings("spark.sql.adaptive.enabled", "false")
    text = "id,note\n" + "".join(
        f'{number},"two\nlines"\n' for number in range(1, 80_001)
    )
    fields = [Field("id", "long"), Field("note", "string")]
    parsed_df = read_csv(spark, file_with(text), fields, multiline=True).where(
        "id = record_no"
    )
    partition_sizes = [
        n_rows
        for _, n_rows in collect_rows(parsed_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 80_000 and max(partition_sizes) < 20_000


def test_column_pruning_does_not_change_rejected_lines(spark, file_with):
    parsed_df = read_csv(spark, file_with("\n".join([*CSV_LINES, "3,,,,many"])), FIELDS)
    assert collect_rows(parsed_df.select("id").where("id IS NOT NULL")) == [(1,)]


def test_read_csv_supports_custom_dialects_time_zones_and_types(spark, file_with):
    fields = [
        Field("note", "string"),
        Field("ok", "boolean"),
        Field("local", "timestamp", "d MMM yyyy HH:mm", "Asia/Tokyo"),
        Field("stamped", "timestamp", "yyyy-MM-dd'T'HH:mmXXX"),
        Field("more", "json"),
    ]
    path = file_with(
        "'it''s|so'|yes|2 Jan 2024 09:00|2024-01-02T01:00+01:00|{\"a\":1}\n||||{"
    )
    dialect = {
        "delimiter": "|",
        "quote": "'",
        "header_lines": 0,
        "true_values": ["yes"],
    }
    midnight = datetime(2024, 1, 2, tzinfo=UTC)
    assert [
        row[3:]
        for row in sorted(collect_rows(read_csv(spark, path, fields, **dialect)))
    ] == [
        (None, "it's|so", True, midnight, midnight, '{"a":1}'),
        ("bad_value", None, None, None, None, None),
    ]


def test_read_jsonl_reads_numbers_as_strings_and_allows_no_trailing_newline(
    spark, file_with
):
    fields = [
        Field("id", "long"),
        Field("day", "string"),
        Field("at", "timestamp", "yyyyMMdd"),
    ]
    path = file_with('{"id":5, "day":20150127}\n\n{"id":6, "at":20150128}')
    parsed_df = read_jsonl(spark, path, fields).select("line_no", "id", "day", "at")
    assert sorted(collect_rows(parsed_df)) == [
        (1, 5, "20150127", None),
        (3, 6, None, datetime(2015, 1, 28, tzinfo=UTC)),
    ]


def test_filter_on_reject_reason_does_not_reparse_json(spark, file_with):
    parsed_df = read_jsonl(spark, file_with("{}"), FIELDS).where(
        "reject_reason IS NULL AND id > 0"
    )
    assert get_physical_plan(parsed_df).count("from_json(") == 1


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path, settings):
    settings("spark.sql.files.maxPartitionBytes", "1000")
    text = "".join(f"{number}\n" for number in range(1, 2001))
    (tmp_path / "deep").mkdir()
    (tmp_path / "deep" / "a.txt").write_text(text)
    (tmp_path / "b.txt.gz").write_bytes(gzip.compress(text.encode()))
    lines = collect_rows(read_lines(spark, str(tmp_path)))
    assert len(lines) == 4000
    assert all(str(line_no) == raw_line for _, line_no, raw_line in lines)


def test_path_filter_keeps_all_lines_of_multi_split_files(spark, tmp_path):
    (input_dir := tmp_path / "inbox").mkdir()
    for name, n_lines in (("a", 17_000), ("b", 29_000)):
        (input_dir / name).write_text(
            "".join(f"{n},{'x' * 980}\n" for n in range(1, n_lines + 1))
        )
    fields = [Field("n", "long"), Field("padding", "string")]
    parsed_df = read_csv(spark, str(input_dir), fields, header_lines=0)
    assert parsed_df.where("file_path LIKE '%/b' AND n = line_no").count() == 29_000
    lines_plan = get_physical_plan(parsed_df).partition("BroadcastExchange")[0]
    assert "raw_line" in lines_plan and "Exchange" not in lines_plan
    assert "FileScan text" not in get_physical_plan(parsed_df)

    state_dir = str(tmp_path / "state")
    store = IndexStore(spark, str(tmp_path / "store"))
    JsonStateStore(spark, f"{state_dir}/last-path").write(f"file:{input_dir}/a")
    parse = partial(parse_csv_lines, fields=fields, dialect=Dialect(header_lines=0))
    lines_df = read_lines(spark, str(input_dir))
    result = load_new_files(
        spark, lambda _: lines_df, parse, store, LoadOptions("a"), state_dir
    )
    assert result.inserted == 29_000


@pytest.mark.parametrize(
    ("option", "line", "expected"),
    [
        ({"escape": "\\"}, r'"a\"b\\c\d",e\\', (r'a"b\c\d', r"e\\")),
        ({"trim_if_not_quoted": True}, '  " a "  ,   ', (" a ", None)),
        ({"allow_extra_columns": True}, 'a,b,"c,d",e', ("a", "b")),
        ({"allow_optional_columns": True}, "a", ("a", None)),
    ],
)
def test_dialect_options_accept_lines_rejected_by_default(
    spark, option, line, expected
):
    lines_df = spark.createDataFrame([(2, line)], "line_no BIGINT, raw_line STRING")
    fields = [Field("a", "string"), Field("b", "string")]
    assert collect_rows(parse_csv_lines(lines_df, fields))[0][2] is not None
    assert collect_rows(parse_csv_lines(lines_df, fields, Dialect(**option)))[0][
        2:
    ] == (None, *expected)


@pytest.mark.parametrize("dialect", [Dialect(header_lines=2), Dialect(escape="\\")])
def test_line_based_parsing_matches_whole_file_parsing(
    spark, tmp_path, monkeypatch, dialect
):
    monkeypatch.setattr(
        csv, "LINE_ORDER", RowOrder("file_path", "line_no", block_rows=5)
    )
    rng = random.Random(0)
    file_contents = {
        str(n): "".join(rng.choices('aa,,\n\n\r"\\', k=300)) + "a" for n in range(10)
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_bytes(text.encode())
    fields = [Field("a", "string"), Field("b", "string")]
    files_df = spark.createDataFrame(
        list(file_contents.items()), "file_path STRING, file_text STRING"
    )
    assert_same_rows(
        collect_rows(
            csv.parse_csv_records(read_inbox(spark, str(tmp_path)), fields, dialect)
        ),
        collect_rows(csv.parse_csv_files(files_df, fields, dialect)),
    )


def test_json_fields_preserve_numeric_precision_and_handle_duplicate_keys(
    spark, file_with
):
    valid_values = [
        '{"a":[1e400,0.12345678901234567890123,":7:","\\""]}',
        "1.50",
        '"[x]"',
        "true",
        "[]",
    ]
    lines = [
        f'{{"id":1,"j":0,"id":2,"j": {value}}}'
        for value in (*valid_values, "null", '{"a":1,"a":2}')
    ]
    fields = [Field("id", "long"), Field("j", "json")]
    parsed_df = read_jsonl(spark, file_with("\n".join(lines)), fields)
    expected = [
        *[(None, 2, value) for value in (*valid_values, None)],
        ("bad_value", None, None),
    ]
    assert [row[3:] for row in sorted(collect_rows(parsed_df))] == expected


def test_deeply_nested_json_is_rejected_but_still_profiled(spark, file_with):
    nested_json = (
        '{"a":' + "[" * 20_000 + '{"b":1' + "0" * 1_200 + "}" + "]" * 20_000 + "}"
    )
    malformed_lines = [
        nested_json[:-1],
        '{"a":NaN,"c":[]}',
        '{"a":01}',
        '{"a":"\\x"}',
        '{"a":1}{}',
        '{"a":[}]',
    ]
    path = file_with("\n".join([nested_json, nested_json, *malformed_lines]))
    assert (
        read_jsonl(spark, path, FIELDS).where("reject_reason = 'malformed'").count()
        == 8
    )
    profile_df = profile_field_types(read_lines(spark, path), "raw_line")
    assert sorted(collect_rows(profile_df)) == [
        ("a", "object", 2, False),
        ("a.b", "integer", 2, False),
    ]


def test_quarantine_records_location_raw_text_and_reason(spark, file_with, tmp_path):
    parsed_df = read_csv(spark, file_with("\n".join(CSV_LINES)), FIELDS)
    result = quarantine_rejects(parsed_df, str(tmp_path / "intake"))
    ((path, *rest),) = collect_rows(result.quarantine)
    assert path.endswith("input.txt") and rest == [3, DECIMAL_COMMA_LINE, "field_count"]
    assert (result.n_rejected, collect_rows(result.good.select("line_no", "id"))) == (
        1,
        [(2, 1)],
    )


def test_unsupported_types_and_dialects_are_rejected(spark, file_with):
    with pytest.raises(LoadRefused, match="field_type"):
        Field("id", "integer")
    with pytest.raises(LoadRefused, match="dialect"):
        read_csv(spark, file_with(""), FIELDS, delimiter="||")
