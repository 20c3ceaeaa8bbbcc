"""Index write semantics: documents with an id are upserted, and those without are appended."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, uuid

from docsink.functions.columns import column


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order_by`` (nulls sort lowest), plus ``aggregates``.

    Map-side aggregation means a hot key shuffles only one row per task.
    """
    value_cols = [column(name) for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*map(column, order_by))).alias(
        "_winner"
    )
    return (
        df.groupBy(*keys)
        .agg(latest, *aggregates)
        .select("_winner.*", "*")
        .drop("_winner")
    )


def get_latest_writes(
    documents: DataFrame, order_by: Sequence[str], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Return the latest document per id, with the id's row count as ``n_writes``.

    Ids are deduplicated within each ``partition_by`` group. Documents without a ``doc_id`` bypass
    the shuffle and are all kept.
    """
    has_id = col("doc_id").isNotNull()
    n_writes = count("*").alias("n_writes")
    latest = latest_per_key(
        documents.where(has_id), [*partition_by, "doc_id"], order_by, n_writes
    )
    return latest.unionByName(
        documents.where(~has_id).withColumn("n_writes", lit(1).cast("long"))
    )


def upsert(
    existing: DataFrame, incoming: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Upsert ``incoming`` into ``existing``, applying writes in ``order_by`` order.

    The last write of an id replaces the whole document; fields are never merged. Rows without an
    id are added as in :func:`append`. ``n_writes`` counts each document's incoming rows.
    Both inputs are combined in a single aggregation, which rows without an id bypass.
    """
    has_id = col("doc_id").isNotNull()
    updates = incoming.where(has_id).withColumns(
        {"generated": lit(False), "_new": lit(True)}
    )
    combined = (
        _with_generated_flag(existing)
        .unionByName(updates, allowMissingColumns=True)
        .drop("n_writes")
    )
    n_writes = count("_new").alias("n_writes")
    merged = latest_per_key(combined, ["doc_id"], ["_new", *order_by], n_writes)
    merged = merged.select(*map(column, combined.columns), "n_writes").drop("_new")
    return append(
        merged, incoming.where(~has_id).withColumn("n_writes", lit(1).cast("long"))
    )


def append(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Append ``incoming`` to ``existing``, filling columns missing on either side with nulls.

    Incoming rows without an id get a generated one, so appending them twice creates duplicates.
    """
    inserts = with_generated_ids(incoming)
    return _with_generated_flag(existing).unionByName(inserts, allowMissingColumns=True)


def _with_generated_flag(existing: DataFrame) -> DataFrame:
    if "generated" in existing.columns:
        return existing
    return existing.withColumn("generated", lit(False))


def with_generated_ids(documents: DataFrame) -> DataFrame:
    """Fill every null ``doc_id`` with a UUID, and mark those rows as ``generated``."""
    doc_id = col("doc_id")
    return documents.withColumns(
        {"generated": doc_id.isNull(), "doc_id": coalesce(doc_id, uuid())}
    )
