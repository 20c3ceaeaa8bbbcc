"""Tests for the command-line interface. The host and password are dummy values."""

import json

import pytest

from docsink import IndexStore, cli
from tests.helpers import collect_rows


@pytest.fixture
def command(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args):
        return cli.main([str(arg) for arg in args]), capsys.readouterr()

    return run_cli


def write_settings_file(directory, source_config, sink_config):
    (directory / "load.json").write_text(
        json.dumps({"in": source_config, "out": sink_config})
    )
    return directory / "load.json"


def test_load_publishes_csv_to_store(spark, command, tmp_path):
    (tmp_path / "in.csv").write_text('id;more\n1;[1]\n1;"{""a"": 2}"\nx;\n')
    fields = [{"name": "id", "type": "long"}, {"name": "more", "type": "json"}]
    source = {
        "format": "csv",
        "path": str(tmp_path / "in.csv"),
        "fields": fields,
        "delimiter": ";",
    }
    sink = {
        "store": str(tmp_path / "store"),
        "index": "shop",
        "mode": "replace",
        "id": "id",
    }
    exit_code, output = command("load", write_settings_file(tmp_path, source, sink))
    totals = json.loads(output.out)
    assert (exit_code, totals["inserted"], totals["rejected_records"]) == (0, 2, 1)
    stored_df = IndexStore(spark, sink["store"]).read("shop").select("doc")
    assert collect_rows(stored_df) == [('{"id":1,"more":{"a":2}}',)]


def test_incremental_load_filters_by_prefix_and_resumes_from_last_path(
    command, tmp_path
):
    (input_dir := tmp_path / "in box" / "é 1+1%").mkdir(parents=True)
    for name in ("a", "b", "../other"):
        (input_dir / name).write_text(" 1 \n")
    source = {
        "format": "csv",
        "path": str(input_dir.parent),
        "fields": [{"name": "n", "type": "long"}],
    }
    source.update(
        header_lines=0, trim_if_not_quoted=True, state_folder=str(tmp_path / "state")
    )
    source.update(path_prefix="é 1+", last_path="é 1+1%/a")
    settings_path = write_settings_file(
        tmp_path, source, {"store": str(tmp_path / "store"), "index": "shop"}
    )

    def run_load(*flags):
        totals = json.loads(command("load", settings_path, *flags)[1].out)
        return totals["inserted"], totals["last_path"]

    assert run_load("--dry-run") == run_load() == (1, "é 1+1%/b")
    (input_dir / "c").write_text("x\n")
    assert run_load() == run_load() == (0, "é 1+1%/c")
    assert command("unused", tmp_path / "store")[1].out == ""


def test_dry_run_does_not_require_cluster(
    spark, command, tmp_path, sample_dir, monkeypatch
):
    source = {"format": "parquet", "path": f"{sample_dir}/accounts.parquet"}
    sink = {"nodes": [{"host": "a.invalid"}], "index": "accounts", "mode": "replace"}
    sink.update(auth_method="basic", user="loader", password_env="TEST_PASSWORD")
    args = ("load", write_settings_file(tmp_path, source, sink), "--dry-run")
    exit_code, output = command(*args)
    assert exit_code == 1 and "needs a user and a password" in output.err

    monkeypatch.setenv("TEST_PASSWORD", "made-up")
    exit_code, output = command(*args)
    n_accounts = spark.read.parquet(source["path"]).count()
    assert (exit_code, json.loads(output.out)["accepted"]) == (0, n_accounts)


@pytest.mark.parametrize(
    ("source", "message"),
    [
        ({"format": "csv"}, "missing settings ['fields', 'path']"),
        (
            {"format": "orc", "path": "in", "delimiter": ";"},
            "unknown settings ['delimiter']",
        ),
        (
            {"format": "jsonl", "path": "in", "fields": [{"name": "a"}]},
            "missing settings ['type']",
        ),
    ],
)
def test_invalid_settings_print_error_message(command, tmp_path, source, message):
    sink = {"store": str(tmp_path / "store"), "index": "shop"}
    exit_code, output = command("load", write_settings_file(tmp_path, source, sink))
    assert exit_code == 1 and message in output.err
    assert not (tmp_path / "store").exists()


def test_jobs_are_listed_and_run(spark, command, tmp_path, sample_dir):
    assert "\nrun_totals: Each run's" in command("jobs")[1].out
    assert (
        command("run", "run_totals", sample_dir, "--output", tmp_path / "out")[0] == 0
    )
    assert "total_inserted" in spark.read.parquet(str(tmp_path / "out")).columns
