"""Tests for index names, load options and retries. Hosts and credentials are dummy values."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import lit

from docsink import Connection, LoadOptions, LoadRefused, RetryPolicy
from docsink.plans.names import (
    check_index_type,
    generation_name,
    is_valid_name,
    major_version,
)
from docsink.plans.settings import parse_cluster_settings
from docsink.sinks.client import Client, Endpoint, Request, Response
from docsink.sinks.cluster import HttpTransport
from docsink.sinks.stand_ins import dry_run_session

NODES = [{"host": "a.invalid"}, {"host": "b.invalid", "port": 9243}]
TIMEOUT = None


@pytest.mark.parametrize("name", ["sample", "café.v2", ".hidden", "k" * 255])
def test_valid_index_names_are_accepted(spark, name):
    assert LoadOptions(name).index == name
    assert spark.range(1).where(is_valid_name(lit(name))).count() == 1


@pytest.mark.parametrize(
    "name",
    [
        "Sample",
        "_sample",
        "-a",
        "+a",
        "sa#mple",
        "a b",
        ".",
        "..",
        "",
        "k" * 261,
        "é" * 128,
    ],
)
def test_invalid_index_names_are_rejected(spark, name):
    assert spark.range(1).where(~is_valid_name(lit(name))).count() == 1
    with pytest.raises(LoadRefused, match="index_name"):
        LoadOptions(name)


def test_replace_mode_reserves_name_length_for_generation_suffix():
    LoadOptions("k" * 239, "replace")
    with pytest.raises(LoadRefused, match="index_name"):
        LoadOptions("k" * 240, "replace")


def test_generation_name_uses_utc_timestamp():
    tokyo_time = datetime(2024, 12, 1, 11, 0, 5, tzinfo=timezone(timedelta(hours=9)))
    assert generation_name("sample", tokyo_time) == "sample_20241201-020005"


def test_index_type_is_required_only_before_version_8():
    check_index_type(None, major_version("10.1.0"))
    check_index_type("_doc", major_version("7.17.9"))
    with pytest.raises(LoadRefused, match="index_type"):
        check_index_type(None, 7)


def test_defaults():
    cluster, options = parse_cluster_settings(
        {"index": "sample", "nodes": NODES, "cluster_name": "unused"}
    )
    assert (options.mode, options.bulk_actions, options.bulk_size) == (
        "insert",
        1000,
        5_242_880,
    )
    assert cluster.endpoint.nodes == ["http://a.invalid:9200", "http://b.invalid:9243"]
    assert cluster.endpoint.retry == RetryPolicy(7, 1000, 120_000)


@pytest.mark.parametrize(
    ("change", "fault"),
    [
        ({"mode": "truncate_insert"}, "mode"),
        ({"mode": ""}, "mode"),
        ({"nodes": []}, "nodes"),
        ({"nodes": [{"port": 1}]}, "nodes"),
        ({"auth_method": "token"}, "auth"),
        ({"auth_method": "basic", "user": "someone"}, "auth"),
        ({"time_zone": "Nowhere/Land"}, "time_zone"),
        ({"bulk_action": 5}, "settings"),
    ],
)
def test_invalid_settings_are_rejected_before_any_request(change, fault):
    with pytest.raises(LoadRefused) as exc_info:
        parse_cluster_settings(
            {"index": "sample", "nodes": NODES, **change}, open_session=pytest.fail
        )
    assert exc_info.value.fault == fault


@pytest.mark.parametrize(
    ("password", "header"),
    [("password", "Basic dXNlcm5hbWU6cGFzc3dvcmQ="), ("é", "Basic dXNlcm5hbWU6w6k=")],
)
def test_basic_auth_credentials_are_encoded_and_omitted_from_repr(password, header):
    connection = Connection(
        NODES, auth_method="basic", user="username", password=password
    )
    session = dry_run_session()
    HttpTransport(connection, lambda: session)
    assert session.get("http://a.invalid/").request.headers["Authorization"] == header
    assert "password" not in repr(connection) and "username" not in repr(connection)


class ScriptedTransport:
    """Stub transport that responds with the given statuses in order, then repeats the last one."""

    def __init__(self, statuses, body=b"{}"):
        self.statuses = statuses
        self.body = body
        self.calls = []

    def send(self, node, request):
        status = self.statuses[min(len(self.calls), len(self.statuses) - 1)]
        self.calls.append((node, request))
        if status is TIMEOUT:
            raise TimeoutError
        return Response(status, self.body)


@pytest.mark.parametrize(
    ("statuses", "repeatable", "outcome", "attempts"),
    [
        ([429, 503, 200], False, "delivered", 3),
        ([302, 201], False, "delivered", 2),
        ([400], True, "refused", 1),
        ([503, 404], True, "not_found", 2),
        ([TIMEOUT, 200], True, "delivered", 2),
        ([TIMEOUT, 200], False, "unsafe_timeout", 1),
        ([503], True, "exhausted", 8),
    ],
)
def test_retries_depend_on_status_and_idempotency(
    statuses, repeatable, outcome, attempts
):
    endpoint = Endpoint(lambda: ScriptedTransport(statuses), sleep=lambda _: None)
    delivery = Client(endpoint).call(Request("POST", "/a/_bulk"), repeatable)
    assert (delivery.outcome, delivery.attempts) == (outcome, attempts)


def test_retries_back_off_rotate_nodes_and_preserve_body():
    transport = ScriptedTransport([503])
    delays = []
    request = Request("POST", "/a/_bulk", b"body")
    endpoint = Endpoint(
        lambda: transport, ("a", "b"), RetryPolicy(4, 1000, 5000), delays.append
    )
    assert Client(endpoint).call(request, repeatable=False).waited_ms == 12_000
    nodes, requests = zip(*transport.calls)
    assert delays == [1, 2, 4, 5]
    assert "".join(nodes) in ("ababa", "babab") and set(requests) == {request}


def test_successful_response_must_be_valid_json():
    endpoint = Endpoint(lambda: ScriptedTransport([200], b"<html>"))
    assert (
        Client(endpoint).call(Request("GET", "/"), repeatable=True).outcome
        == "bad_reply"
    )
