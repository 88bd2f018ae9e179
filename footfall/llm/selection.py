"""Filter and sample documents by id without shuffling the text of unselected documents."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import as_text
from footfall.operators.skew import broadcast_if_small

MAX_LABELS = 1000


def _join_on_ids(docs: DataFrame, ids: DataFrame, key: Column, how: str) -> DataFrame:
    lookup_ids = broadcast_if_small(ids, ids.count()).toDF("wanted_id")
    return docs.join(lookup_ids, key == lookup_ids["wanted_id"], how)


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep documents listed in the single-column ``ids``, which is broadcast if small enough."""
    return _join_on_ids(docs, ids, docs["doc_id"], "left_semi")


def exclude_ids(
    docs: DataFrame, ids: DataFrame, key: Column | None = None
) -> DataFrame:
    """Drop documents whose join ``key`` (default ``doc_id``) is in the single-column ``ids``."""
    return _join_on_ids(docs, ids, docs["doc_id"] if key is None else key, "left_anti")


def sample_training_docs(
    docs: DataFrame, labels: DataFrame, limit: int, per_label: bool
) -> DataFrame:
    """Return ``doc_id, label, text`` for at most ``limit`` documents, overall or ``per_label``.

    ``labels`` has ``doc_id`` and ``label`` columns; rows with a null in either are skipped. The ids
    with the smallest hashes are selected, so the sample is independent of partitioning and row
    order. Label counts are used to prefilter, so only a few extra rows reach the final sort.
    """
    labels = labels.select("doc_id", "label").dropna()
    label_counts = dict(labels.groupBy("label").count().limit(MAX_LABELS + 1).collect())
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"there are more than {MAX_LABELS} different labels")

    population = F.lit(max(sum(label_counts.values()), 1))
    if per_label and label_counts:
        population = F.map_from_arrays(
            F.lit([*label_counts]), F.lit([*label_counts.values()])
        )[F.col("label")]
    uniform_hash = F.xxhash64("doc_id") / 2.0**64 + 0.5
    oversample_size = limit + 8 * math.sqrt(limit) + 16
    entry = F.struct(uniform_hash.alias("draw"), "doc_id", "label")
    sampled_labels = (
        labels.where(uniform_hash * population <= oversample_size)
        .groupBy(*["label"] * per_label)
        .agg(F.slice(F.sort_array(F.collect_set(entry)), 1, limit).alias("entries"))
        .select(F.inline("entries"))
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max(as_text("text")).alias("text"))
    )
