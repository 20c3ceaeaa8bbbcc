"""Read a directory of Parquet tables as lists of dicts, with derived views shared across jobs."""

from collections import defaultdict
from functools import cached_property
from operator import itemgetter

import pyarrow.parquet as pq

from tests.plain import formats


def group_by(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*columns)(row)].append(row)
    return groups


def values(row, *columns):
    return tuple(row[column] for column in columns)


def event_time_sort_key(row):
    """Return a sort key for ascending event time, nulls first."""
    return (
        row["event_time"] is not None,
        row["event_time"],
        row["task_id"],
        row["row_no"],
    )


class Tables:
    """Expose each Parquet table as a lazily loaded, cached attribute."""

    def __init__(self, folder):
        self.folder = folder

    def __getattr__(self, name):
        if name.startswith("_"):
            raise AttributeError(name)
        rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        setattr(self, name, rows)
        return rows

    @cached_property
    def rows(self):
        """The purchases in input order, each with its ``doc`` and ``doc_bytes``."""
        ordered = sorted(self.purchases, key=itemgetter("task_id", "row_no"))
        docs = [formats.encode_document(row) for row in ordered]
        return [
            {**r, "doc": doc, "doc_bytes": formats.size(doc)}
            for r, doc in zip(ordered, docs)
        ]

    @cached_property
    def last_rows(self):
        """The last purchase in input order for each non-null ID, keyed by the ID as a string."""
        return {str(row["id"]): row for row in self.rows if row["id"] is not None}

    @cached_property
    def csv(self):
        """The CSV data lines in input order, with ``reason`` and typed fields."""
        lines = sorted(self.csv_lines, key=itemgetter("file_path", "line_no"))
        return [
            _with_parse_result(line, *formats.parse_csv_record(text))
            for line in lines
            if line["line_no"] != 1 and (text := line["raw_line"].removesuffix("\r"))
        ]

    @cached_property
    def forms(self):
        """The records parsed from whole CSV files, including multiline records."""
        return [
            _with_parse_result(
                {**file, "record_no": record_no}, *formats.parse_csv_record(record)
            )
            for file in self.csv_files
            for record_no, record in enumerate(
                formats.split_csv_file(file["file_text"]), start=1
            )
        ]

    @cached_property
    def jsonl(self):
        """The non-blank JSON lines in input order, with ``reason`` and typed fields."""
        lines = sorted(self.json_lines, key=itemgetter("file_path", "line_no"))
        return [
            _with_parse_result(line, *formats.parse_json_record(line["raw_line"]))
            for line in lines
            if line["raw_line"].strip(" \t\r")
        ]

    def index(self, name):
        """Return the documents in an index, keyed by document ID."""
        return {
            row["doc_id"]: row["doc"]
            for row in self.index_docs
            if row["index_name"] == name
        }

    def behind(self, alias):
        return [entry for entry in self.index_catalog if alias in entry["aliases"]]

    def batches(
        self, bulk_actions=1000, bulk_size=5_242_880, size_of=itemgetter("doc_bytes")
    ):
        """Batch each task's purchases and return (task, batch_no, rows) tuples."""
        return [
            (task, batch_no, batch)
            for task, rows in group_by(self.rows, "task_id").items()
            for batch_no, batch in enumerate(
                formats.cut(rows, size_of, bulk_actions, bulk_size)
            )
        ]


def _with_parse_result(line, reason, fields):
    return {**line, "reason": reason, **fields}
