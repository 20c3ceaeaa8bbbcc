"""The command line: run a load from a settings file, or one of the ready-made jobs."""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Sequence
from pathlib import Path

from docsink.errors import DocsinkError
from docsink.jobs import all_jobs
from docsink.plans.files import load_settings_file
from docsink.session import build_session
from docsink.sinks.index_store import IndexStore


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    chosen = _build_parser().parse_args(argv)
    try:
        chosen.command(chosen)
    except DocsinkError as error:
        print(f"docsink: {error}", file=sys.stderr)
        return 1
    return 0


def _load(chosen: argparse.Namespace) -> None:
    is_url = "://" in chosen.settings
    path = chosen.settings if is_url else f"file:{Path(chosen.settings).resolve()}"
    print(json.dumps(load_settings_file(build_session(), path, chosen.dry_run)))


def _list_unused(chosen: argparse.Namespace) -> None:
    for folder in IndexStore(build_session(), chosen.store).unused_folders():
        print(folder)


def _run(chosen: argparse.Namespace) -> None:
    result = all_jobs()[chosen.job](build_session(), chosen.data_dir)
    if chosen.output:
        result.write.parquet(chosen.output)
    else:
        result.show(truncate=60)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in sorted(all_jobs().items()):
        print(f"{name}: {job.__doc__.splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="docsink", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    load_parser = subparsers.add_parser(
        "load", help="run the load that a JSON file describes"
    )
    load_parser.add_argument(
        "settings", help="a local path, or a URL that Spark can read"
    )
    load_parser.add_argument(
        "--dry-run", action="store_true", help="leave the target untouched"
    )
    load_parser.set_defaults(command=_load)

    run_parser = subparsers.add_parser("run", help="run a ready-made job")
    run_parser.add_argument("job", choices=sorted(all_jobs()), metavar="job")
    run_parser.add_argument("data_dir", help="the folder that holds the Parquet tables")
    run_parser.add_argument(
        "--output", help="write the result to this new folder, not the screen"
    )
    run_parser.set_defaults(command=_run)

    unused_parser = subparsers.add_parser(
        "unused", help="list a store's folders that no index uses"
    )
    unused_parser.add_argument("store", help="the root folder of an index store")
    unused_parser.set_defaults(command=_list_unused)

    subparsers.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        command=_list_jobs
    )
    return parser
