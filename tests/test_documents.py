"""Tests for serializing rows to JSON documents and deserializing them."""

import random
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from docsink import (
    Field,
    LoadRefused,
    conform,
    from_documents,
    to_documents,
    with_action,
)
from tests.helpers import assert_same_rows, get_physical_plan, collect_rows
from tests.plain.formats import format_number

TIMESTAMP_SCHEMA = (
    "id BIGINT, account BIGINT, time TIMESTAMP, purchase TIMESTAMP, flg BOOLEAN, score DOUBLE, "
    "comment STRING"
)
STRING_TIMESTAMP_SCHEMA = TIMESTAMP_SCHEMA.replace("TIMESTAMP", "STRING")
TIME, DAY = (
    datetime.fromtimestamp(seconds, UTC) for seconds in (1422386629, 1422316800)
)
PURCHASE_ROW = (1, 32864, TIME, DAY, True, 123.45, "sample")


def encode_single_row(spark, row, schema, **options):
    return to_documents(spark.createDataFrame([row], schema), **options).first().doc


def test_timestamps_include_milliseconds_and_offset(spark):
    assert encode_single_row(spark, PURCHASE_ROW, TIMESTAMP_SCHEMA) == (
        '{"id":1,"account":32864,"time":"2015-01-27T19:23:49.000+0000",'
        '"purchase":"2015-01-27T00:00:00.000+0000","flg":true,"score":123.45,"comment":"sample"}'
    )


def test_timestamps_use_configured_time_zone(spark):
    doc = encode_single_row(
        spark, PURCHASE_ROW, TIMESTAMP_SCHEMA, columns=["time"], time_zone="Asia/Tokyo"
    )
    assert doc == '{"time":"2015-01-28T04:23:49.000+0900"}'


def test_date_like_strings_are_unchanged(spark):
    row = (1, 32864, "2015-01-27 19:23:49", "2015-01-27", True, 123.45, "sample")
    assert encode_single_row(spark, row, STRING_TIMESTAMP_SCHEMA) == (
        '{"id":1,"account":32864,"time":"2015-01-27 19:23:49","purchase":"2015-01-27",'
        '"flg":true,"score":123.45,"comment":"sample"}'
    )


@pytest.mark.parametrize(
    ("fill", "nulls"), [(False, ""), (True, '"account":null,"time":null,')]
)
def test_nulls_are_written_only_when_fill_null_is_enabled(spark, fill, nulls):
    row = (2, None, None, "2015-01-27", True, 123.45, "sample")
    assert encode_single_row(
        spark, row, STRING_TIMESTAMP_SCHEMA, fill_null_for_empty_column=fill
    ) == (
        f'{{"id":2,{nulls}"purchase":"2015-01-27","flg":true,"score":123.45,"comment":"sample"}}'
    )


@pytest.mark.parametrize(
    ("row", "fill", "expected"),
    [
        (
            ('{ "k" :\n[1.50, "a b"] }', 1, "null"),
            False,
            '{"a":{"k":[1.50,"a b"]},"n":1,"z":null}',
        ),
        ((None, None, "7"), False, '{"z":7}'),
        ((None, None, None), False, "{}"),
        ((None, None, None), True, '{"a":null,"n":null,"z":null}'),
    ],
)
def test_json_columns_are_embedded_in_place(spark, row, fill, expected):
    options = {"json_columns": ["a", "z"], "fill_null_for_empty_column": fill}
    assert (
        encode_single_row(spark, row, "a STRING, n INT, z STRING", **options)
        == expected
    )


def test_malformed_json_cannot_inject_fields(spark):
    with pytest.raises(PySparkException, match="not valid JSON"):
        encode_single_row(spark, ('1,"admin":true',), "a STRING", json_columns=["a"])


def test_special_column_names_work_as_keys_and_id(spark):
    df = spark.createDataFrame([(1, 2, "x")], ["a.b", 'c`"', "doc"])
    assert collect_rows(to_documents(df, id="a.b")) == [
        ("1", '{"a.b":1,"c`\\"":2,"doc":"x"}')
    ]


@pytest.mark.parametrize("options", [{"id": "ID"}, {"columns": ["missing"]}])
def test_unknown_columns_are_rejected(spark, options):
    with pytest.raises(LoadRefused):
        to_documents(spark.range(1), **options)


def test_ids_use_same_format_as_document_values(spark):
    df = spark.sql(
        "SELECT 2e23 AS d, double('NaN') AS n, true AS b, DATE '2024-01-02' AS day, "
        "X'FF' AS bytes, 1.50 AS money, TIMESTAMP_NTZ '2024-01-02 03:04:05.6789' AS t"
    )
    ids = [
        to_documents(df, id=name, time_zone="+01:00").first().doc_id
        for name in df.columns
    ]
    assert ids == [
        *("2.0E23", "NaN", "true", "2024-01-02", "/w==", "1.50"),
        "2024-01-02T04:04:05.678+0100",
    ]


@pytest.mark.parametrize(("dtype", "reach"), [(np.float64, 300), (np.float32, 33)])
@pytest.mark.parametrize("shape", ["x", "array(x)"])
def test_floats_use_shortest_round_trip_representation(spark, dtype, reach, shape):
    rng = random.Random(1)
    numbers = [2.0**power for power in range(-110, 110)]
    numbers += [
        f"{rng.randint(1, 999)}e{rng.randint(-reach, reach)}" for _ in range(9999)
    ]
    numbers += [rng.uniform(-1, 1) * 10 ** rng.randint(-12, 26) for _ in range(9999)]
    numbers += [
        np.finfo(dtype).max,
        np.finfo(dtype).min,
        np.finfo(dtype).tiny,
        -(2.0**-97),
    ]
    df = spark.createDataFrame(
        pa.table({"x": np.array(list(map(float, numbers)), dtype)})
    )
    documents_df = to_documents(
        df.selectExpr("x", f"{shape} AS y"), columns=["y"], keep=["x"]
    )
    for number, _, doc in collect_rows(documents_df):
        text = doc.removeprefix('{"y":').strip("[]}")
        assert dtype(text) == dtype(number)
        assert len(text) == len(format_number(dtype(number))), text


def test_nested_floats_use_shortest_representation(spark):
    df = spark.sql(
        "SELECT map('k', array(named_struct('x', 2e23, 'y', 0.5D), NULL)) AS m"
    )
    assert to_documents(df).first().doc == '{"m":{"k":[{"x":2.0E23,"y":0.5},null]}}'


def test_codegen_succeeds_with_many_float_columns(spark, settings):
    settings("spark.sql.codegen.fallback", "false")
    wide_df = spark.range(1).selectExpr(*[f"id + 2e23 AS c{i}" for i in range(60)])
    assert to_documents(wide_df).first().doc.count(":2.0E23") == 60


def test_document_round_trip_preserves_rows(spark):
    types = (
        "long",
        "long",
        "timestamp",
        "timestamp",
        "boolean",
        "double",
        "string",
        "json",
    )
    df = spark.createDataFrame(
        [(*PURCHASE_ROW, '{"a":[1]}'), (None,) * 8], f"{TIMESTAMP_SCHEMA}, more STRING"
    )
    fields = [Field(name, field_type) for name, field_type in zip(df.columns, types)]
    documents_df = to_documents(df, time_zone="America/St_Johns", json_columns=["more"])
    decoded_df = (
        from_documents(documents_df, fields).where("readable").select(*df.columns)
    )
    assert_same_rows(collect_rows(decoded_df), collect_rows(df))


def test_conform_casts_nested_values_and_is_idempotent(spark):
    df = spark.sql(
        "SELECT array(map('k', named_struct('n', 1Y, 't', TIMESTAMP_NTZ '2024-01-01 09:00:00'))) a"
    )
    conformed_df = conform(df, "Asia/Tokyo")
    assert conformed_df.dtypes == [
        ("a", "array<map<string,struct<n:bigint,t:timestamp>>>")
    ]
    reconformed_df = conform(conformed_df, "America/New_York").selectExpr("a[0]['k'].t")
    assert collect_rows(reconformed_df) == [(datetime(2024, 1, 1, tzinfo=UTC),)]


def test_encoding_runs_in_single_jvm_stage_with_column_pruning(spark, sample_dir):
    purchases_df = spark.read.parquet(f"{sample_dir}/purchases.parquet")
    plan = get_physical_plan(
        with_action(to_documents(purchases_df, columns=["id", "score"], id="id"))
    )
    assert plan.startswith("*(1) Project")
    assert "ReadSchema: struct<id:bigint,score:double>" in plan
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))
