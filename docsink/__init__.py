"""Convert Spark tables to JSON documents and bulk load them into search indices."""

import sys

from pyspark import cloudpickle

from docsink.errors import (
    DeliveryError,
    DocsinkError,
    LoadFailed,
    LoadRefused,
    LoadStopped,
    SnapshotTimeout,
    UnconfirmedChange,
)
from docsink.operators.batching import (
    assign_batches,
    assign_batches_by_count,
    to_requests,
)
from docsink.operators.cutting import Caps
from docsink.operators.documents import to_documents, with_action
from docsink.operators.merge import append, upsert
from docsink.operators.ordering import RowOrder
from docsink.operators.totals import load_total, task_report
from docsink.plans.load import load, load_documents, load_routed
from docsink.plans.options import LoadOptions
from docsink.plans.report import LoadReport
from docsink.plans.settings import write_index
from docsink.sinks.client import RetryPolicy
from docsink.sinks.cluster import Connection, SearchCluster
from docsink.sinks.export import export_requests
from docsink.sinks.index_store import IndexStore
from docsink.sinks.tables import replace_table
from docsink.sources.conform import conform
from docsink.sources.csv import read_csv
from docsink.sources.fields import Field
from docsink.sources.intake import quarantine_rejects
from docsink.sources.jsonl import read_jsonl
from docsink.sources.stored import from_documents

# Pickle by value to ship task code to the executors, so they do not need docsink installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "Caps",
    "Connection",
    "DeliveryError",
    "DocsinkError",
    "Field",
    "IndexStore",
    "LoadFailed",
    "LoadOptions",
    "LoadRefused",
    "LoadReport",
    "LoadStopped",
    "RetryPolicy",
    "RowOrder",
    "SearchCluster",
    "SnapshotTimeout",
    "UnconfirmedChange",
    "append",
    "assign_batches",
    "assign_batches_by_count",
    "conform",
    "export_requests",
    "from_documents",
    "load",
    "load_documents",
    "load_routed",
    "load_total",
    "quarantine_rejects",
    "read_csv",
    "read_jsonl",
    "replace_table",
    "task_report",
    "to_documents",
    "to_requests",
    "upsert",
    "with_action",
    "write_index",
]
