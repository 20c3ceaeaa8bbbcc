"""Reindex an alias from its existing documents."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql.functions import array, array_position, col, lit, map_from_arrays, when

from docsink.operators.documents import encode_document
from docsink.operators.merge import latest_per_key
from docsink.plans.load import load_documents
from docsink.plans.options import LoadOptions
from docsink.plans.report import LoadReport
from docsink.sinks.index_store import IndexStore
from docsink.sources.fields import Field
from docsink.sources.stored import from_documents


def reindex(
    store: IndexStore,
    options: LoadOptions,
    fields: Sequence[Field],
    run_time: datetime | None = None,
) -> LoadReport:
    """Rebuild the alias ``options.index`` from its documents, re-encoded using ``options``.

    Documents are deduplicated by id, keeping the one from the newest index that contains the id.
    Documents that cannot be parsed with ``fields`` are copied unchanged. The ``from_index`` and
    ``rewritten`` labels record each document's source index and whether it was re-encoded.
    """
    catalog_entries = store.catalog(options.index).indices
    indices_oldest_first = sorted(
        store.resolve(options.index),
        key=lambda name: (
            datetime.fromisoformat(catalog_entries[name].created_at),
            name,
        ),
    )
    recency = array_position(
        lit(indices_oldest_first).cast("array<string>"), col("index_name")
    )
    source_df = store.read(options.index).select(
        "doc_id", "doc", "index_name", recency.alias("_recency")
    )
    parsed_df = from_documents(
        latest_per_key(source_df, ["doc_id"], ["_recency"]), fields
    )
    encoded_doc = encode_document(
        [parsed_df.schema[field.name] for field in fields],
        options.time_zone,
        options.fill_null_for_empty_column,
        [field.name for field in fields if field.type == "json"],
    )
    labels = map_from_arrays(
        lit(["from_index", "rewritten"]),
        array("index_name", col("readable").cast("string")),
    )
    documents_df = parsed_df.select(
        "doc_id",
        when(col("readable"), encoded_doc).otherwise(col("doc")).alias("doc"),
        labels.alias("labels"),
    )
    options = replace(options, mode="replace", unique_ids=True)
    return load_documents(documents_df, store, options, run_time=run_time)
