"""Compare documents by id: source against index, and each generation against the previous one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    explode,
    lag,
    lit,
    nullif,
    regexp_extract,
    struct,
    when,
)

from docsink.functions.columns import column, digest
from docsink.functions.timestamps import truncate_to_millis
from docsink.operators.skew import broadcast_if_small
from docsink.plans.names import GENERATION_PATTERN
from docsink.sources.fields import Field
from docsink.sources.stored import from_documents


def find_changed_documents(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the ``incoming`` documents that are missing from ``stored`` or whose text differs.

    Expects one incoming document per id. Adds ``change_kind``, which is 'new' or 'changed'.
    Only the digests of stored documents are shuffled.
    """
    digests = stored.select("doc_id", digest("doc").alias("_stored"))
    change_kind = when(col("_stored").isNull(), "new").otherwise("changed")
    return (
        incoming.join(digests, "doc_id", "left")
        .where(~col("_stored").eqNullSafe(digest("doc")))
        .select(*incoming.columns, change_kind.alias("change_kind"))
    )


def reconcile(
    source: DataFrame, stored: DataFrame, fields: Sequence[Field]
) -> DataFrame:
    """Reconcile typed source rows with the documents stored in their index.

    Returns ``doc_id``, ``status`` and ``differing_fields`` for each id on either side. The status
    is 'missing', 'extra', 'unreadable', 'different' or 'equal'. The comparison uses typed values,
    with timestamps at millisecond precision, so JSON formatting does not affect the result.
    """
    normalized_cols = [
        (
            truncate_to_millis(column(f.name))
            if f.type == "timestamp"
            else column(f.name)
        ).alias(f.name)
        for f in fields
    ]
    expected = source.select("doc_id", struct(*normalized_cols).alias("expected"))
    actual = from_documents(stored.select("doc_id", "doc"), fields).select(
        "doc_id", "readable", struct(*[column(f.name) for f in fields]).alias("found")
    )
    mismatches = [
        when(~col("expected")[f.name].eqNullSafe(col("found")[f.name]), f.name)
        for f in fields
    ]
    is_comparable = col("expected").isNotNull() & col("readable")
    differing_fields = when(is_comparable, nullif(concat_ws(",", *mismatches), lit("")))
    status = (
        when(col("readable").isNull(), "missing")
        .when(col("expected").isNull(), "extra")
        .when(~col("readable"), "unreadable")
        .when(col("differing_fields").isNotNull(), "different")
        .otherwise("equal")
    )
    return (
        expected.join(actual, "doc_id", "full")
        .withColumn("differing_fields", differing_fields)
        .select("doc_id", status.alias("status"), "differing_fields")
    )


def diff_generations(catalog: DataFrame, documents: DataFrame) -> DataFrame:
    """Count added, removed, changed and unchanged documents between consecutive generations."""
    base_name = regexp_extract("index_name", GENERATION_PATTERN, 1)
    previous_index = lag("index_name").over(
        Window.partitionBy(base_name).orderBy("index_name")
    )
    pairs = (
        catalog.where(col("index_name").rlike(GENERATION_PATTERN))
        .select(col("index_name").alias("new_index"), previous_index.alias("old_index"))
        .where(col("old_index").isNotNull())
    )
    # A generation appears in up to two pairs: once as the new side and once as the old.
    sides = pairs.select(
        "new_index", explode(array("new_index", "old_index")).alias("side")
    )
    is_new = col("side") == col("new_index")
    old_digest = col("old")
    new_digest = col("new")
    count_conditions = {
        "n_added": old_digest.isNull(),
        "n_removed": new_digest.isNull(),
        "n_changed": old_digest != new_digest,
        "n_same": old_digest == new_digest,
    }
    diff_counts = (
        documents.where(col("index_name").rlike(GENERATION_PATTERN))
        .select(
            col("index_name").alias("side"), "doc_id", digest("doc").alias("digest")
        )
        .join(broadcast_if_small(sides), "side")
        .groupBy("new_index", "doc_id")
        .agg(
            F.max(when(~is_new, col("digest"))).alias("old"),
            F.max(when(is_new, col("digest"))).alias("new"),
        )
        .groupBy("new_index")
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
    )
    return pairs.join(diff_counts, "new_index", "left").fillna(
        0, list(count_conditions)
    )
