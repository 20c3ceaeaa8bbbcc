"""Size-limited, deterministic samples of labelled documents for training the classifiers."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    length,
    lit,
    struct,
    xxhash64,
)

from docsink.llm.text import or_empty, uniform
from docsink.session import collect_control_rows
from docsink.storage import ScratchTables

MAX_LABELS = 1_000


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_docs: int
) -> DataFrame:
    """Return a stratified sample of at most ``max_docs`` documents, deduplicated by ``doc_id``.

    ``labels`` must contain ``doc_id`` and the column named by ``label_col``; rows with a null in
    either are ignored. The result has ``doc_id``, ``priority``, ``label`` and ``text``. Labels
    with enough documents are roughly balanced, both overall and up to any ``priority`` cutoff.
    Sampling is based on id hashes, and only the sampled texts are shuffled. Raises an error if
    there are more than ``MAX_LABELS`` distinct labels.
    """
    valid_labels = labels.select("doc_id", col(label_col).alias("label")).dropna()
    counts = collect_control_rows(
        valid_labels.groupBy("label").count(), f"values of {label_col}", MAX_LABELS
    )
    count_by_label = create_map(*[lit(value) for row in counts for value in row])
    label_count = count_by_label[col("label")] if counts else lit(0)
    sampled_labels = (
        valid_labels.withColumn("priority", uniform("doc_id") * label_count)
        .where(col("priority") <= max_docs)
        .distinct()
        .orderBy("priority", "doc_id", "label")
        .limit(max_docs)
    )
    texts = docs.select("doc_id", or_empty("text").alias("text"))
    first_row = F.min(struct("priority", "label", "text")).alias("first")
    sample = (
        texts.join(broadcast(sampled_labels), "doc_id").groupBy("doc_id").agg(first_row)
    )
    return sample.select("doc_id", "first.*")


def fetch_examples(sample: DataFrame, max_chars: int) -> tuple[list[str], list[Any]]:
    """Collect full texts and their labels from a :func:`labelled_sample` to the driver.

    Documents are selected in priority order, skipping any that would take the total length
    above ``max_chars``.
    """
    with ScratchTables(sample.sparkSession) as scratch:
        keyed_sample = sample.withColumns(
            {"key": xxhash64("doc_id"), "n_chars": length("text")}
        )
        materialized = scratch.table(keyed_sample, "examples")
        selected_keys, remaining_chars = [], max_chars
        for _, key, n_chars in sorted(
            materialized.select("priority", "key", "n_chars").collect()
        ):
            if n_chars <= remaining_chars:
                selected_keys.append(f"{key}L")
                remaining_chars -= n_chars
        examples = (
            materialized.where(f"key IN ({', '.join(selected_keys) or 'NULL'})")
            .toArrow()
            .sort_by("key")
        )
    return examples["text"].to_pylist(), examples["label"].to_pylist()
