"""Cluster exact and near duplicates by the weighted Jaccard similarity of word shingles.

1. In a single pass, compute a digest of each document's bag of shingles and one LSH bucket per band
   of its BagMinHash signature. Documents with identical bags are collapsed into a single node.
2. Verify the members of each bucket against its smallest member, the pivot. The pivot may be only a
   fragment, so members of large buckets are also verified against a random member. This takes at
   most two comparisons per member and band, regardless of cluster size.
3. Prune the remaining candidates. Members of a bucket may match each other but not the pivot, which
   is only possible if enough of their shingles occur in other clusters. Counting those shingles
   rules out documents that only share a passage.
4. Compare the rest exactly, in tiles of bounded size. Each tile emits only a spanning forest of its
   matches, which preserves connectivity between all similar members of a bucket.

Only the texts of documents that share a bucket are shuffled. Aggregations use map-side combining,
and joins on potentially skewed keys read materialized tables so that adaptive query execution can
split the skewed partitions. These tables are written to shared storage and survive executor loss.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm import bag_minhash
from footfall.llm.arrays import RaggedArray, mix64, lengths_to_offsets, hash_spans
from footfall.llm.batches import as_text, apply_text_udf, iter_slices, to_struct_array
from footfall.llm.components import label_components, find_roots
from footfall.llm.selection import filter_by_ids, exclude_ids
from footfall.operators.skew import (
    broadcast_if_small,
    find_hot_keys,
    input_size_hint,
    salted_join,
)
from footfall.storage import materialize, temporary_folder

_BAG = ["digest_high", "digest_low", "size"]
_ROUNDING_ERROR = 1e-12
_CROWDED_BUCKET = 32
_TILE_COLUMNS = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts with similarity ``s`` share no bucket with probability ``(1 - s ** band_slots) **
    bands``. With the defaults, this false negative rate is 1 in 20,000 at the threshold and 1 in 5
    billion at 0.9. ``tile_size`` bounds the number of texts on each side of a tile and does not
    affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_slots: int = 5
    tile_size: int = 256

    def is_enough(self, overlap, left_size, right_size):
        """Return whether the Jaccard similarity meets the threshold. Accepts arrays or columns."""
        return overlap >= (self.threshold - _ROUNDING_ERROR) * (
            left_size + right_size - overlap
        )

    def elements(self, texts: pa.Array) -> RaggedArray:
        """Return each text's bag of shingles encoded as a set."""
        return bag_minhash.bags_to_sets(
            bag_minhash.build_shingle_bags(texts, self.shingle_words)
        )

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return the digest, size and LSH buckets of each text's bag of shingles."""
        bags = bag_minhash.build_shingle_bags(texts, self.shingle_words)
        signatures = bag_minhash.compute_signatures(bags, self.bands * self.band_slots)
        # Clear the low-order bits, since logarithm results can differ slightly between CPUs.
        slots = mix64(
            (signatures.view(np.uint64) >> 12 << 12)
            + np.arange(signatures.shape[1], dtype="u8")
        )
        buckets = slots.reshape(-1, self.band_slots).sum(axis=1).view(np.int64)
        starts, ends = bags.offsets[:-1], bags.offsets[1:]
        return to_struct_array(
            digest_high=hash_spans(bags.values, starts, ends).view(np.int64),
            digest_low=hash_spans(mix64(bags.values), starts, ends).view(np.int64),
            size=bags.lengths,
            buckets=RaggedArray(
                buckets, np.arange(len(bags) + 1) * self.bands
            ).to_arrow(),
        )

    def verify(self, left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        """Return whether the exact similarity of each pair of texts meets the threshold."""
        left = self.elements(left_texts)
        right = self.elements(right_texts)
        intersections = (
            np.intersect1d(left[row], right[row], True) for row in range(len(left))
        )
        overlaps = np.fromiter(map(len, intersections), np.int64)
        return pa.array(self.is_enough(overlaps, left.lengths, right.lengths))


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, class_id, is_duplicate`` for every row. Ids must be integers.

    A cluster is a connected component of the similarity graph. Its ``class_id`` is its smallest
    ``doc_id``, and all its other documents are flagged as duplicates. Texts without words,
    including nulls, form one cluster. Rows that share an id are treated as one document. Rows with
    a null id get a null ``class_id`` and are never duplicates. Other columns are ignored, and empty
    input produces empty output.
    """
    with temporary_folder(docs.sparkSession) as temp_dir:
        return materialize(_assign_clusters(docs, config, temp_dir))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`cluster_near_duplicates` cluster.

    Rows with the same id and text are deduplicated, but rows with a null id are always kept. All
    columns are preserved.
    """
    with temporary_folder(docs.sparkSession) as temp_dir:
        duplicates = materialize(
            _assign_clusters(docs, config, temp_dir)
            .groupBy("doc_id")
            .agg(
                F.bool_and("is_duplicate").alias("is_duplicate"),
                F.count("*").alias("rows"),
            )
            .where("doc_id IS NOT NULL AND (is_duplicate OR rows > 1)")
        )
    unique_docs = exclude_ids(docs, duplicates.select("doc_id"))
    repeated_ids = duplicates.where("NOT is_duplicate").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_ids(docs, repeated_ids).dropDuplicates(["doc_id", "text"])
    )


def _assign_clusters(
    docs: DataFrame, config: SimilarityConfig, temp_dir: str
) -> DataFrame:
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketch = apply_text_udf(
        config.sketch,
        "digest_high bigint, digest_low bigint, size bigint, buckets array<bigint>",
        "text",
    )
    sketches = docs.select("doc_id", sketch.alias("sketch")).select(
        "doc_id", "sketch.*"
    )
    sketches = materialize(sketches, temp_dir)
    nodes = sketches.groupBy(*_BAG, "buckets").agg(F.min("doc_id").alias("node"))
    nodes = materialize(nodes, temp_dir)

    members = _get_bucket_members(nodes, temp_dir)
    candidates = filter_by_ids(docs, members.select("node").distinct())
    texts = materialize(candidates.toDF("node", "text"), temp_dir)
    labels = label_components(
        _build_pivot_edges(members, texts, config, temp_dir), temp_dir
    )
    labels = _merge_remaining_components(members, texts, labels, config, temp_dir)

    cluster_ids = materialize(
        labels.groupBy("component").agg(F.min("node").alias("name")), temp_dir
    )
    labelled_nodes = nodes.join(labels.join(cluster_ids, "component"), "node", "left")
    class_id = F.when(F.isnotnull("doc_id"), F.coalesce("name", "node"))
    return (
        sketches.join(labelled_nodes, _BAG)
        .select("doc_id", class_id.alias("class_id"))
        .withColumn("is_duplicate", ~F.col("doc_id").eqNullSafe(F.col("class_id")))
    )


def _get_bucket_members(nodes: DataFrame, temp_dir: str) -> DataFrame:
    """Return the members of non-singleton buckets, joined with each bucket's pivots."""
    members = nodes.dropna(subset="node").select("node", "size", F.explode("buckets"))
    members = members.toDF("node", "size", "bucket")
    # Break size ties the same way in every bucket to reduce the number of distinct pairs.
    pivot_sort_key = F.shiftleft("size", 32) + F.hash("node")
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("members"),
        F.min_by("node", pivot_sort_key).alias("pivot"),
        F.min("size").alias("pivot_size"),
        F.min_by("node", F.xxhash64("node")).alias("drawn"),
        F.min_by("size", F.xxhash64("node")).alias("drawn_size"),
    )
    candidate_buckets = materialize(bucket_stats.where("members > 1"), temp_dir)
    return materialize(members.join(candidate_buckets, "bucket"), temp_dir)


def _build_pivot_edges(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig, temp_dir: str
) -> DataFrame:
    """Return an edge for each member-pivot pair whose texts meet the similarity threshold."""
    min_size = F.least("size", "pivot_size")
    max_size = F.greatest("size", "pivot_size")
    large_bucket_members = members.where(F.col("members") >= _CROWDED_BUCKET)
    pairs = (
        members.select("node", "size", "pivot", "pivot_size")
        .union(large_bucket_members.select("node", "size", "drawn", "drawn_size"))
        .where("node != pivot")
        .where(config.is_enough(min_size, min_size, max_size))
        .select("node", "pivot")
    )
    num_pairs = pairs.count()
    with input_size_hint(pairs.sparkSession, num_pairs):
        hot_pivots = find_hot_keys(pairs, ["pivot"])
    distinct_pairs = broadcast_if_small(pairs.distinct(), num_pairs)
    pivots = broadcast_if_small(pairs.select("pivot").distinct(), num_pairs)
    pivot_texts = materialize(
        texts.toDF("pivot", "pivot_text").join(pivots, "pivot"), temp_dir
    )
    text_pairs = salted_join(
        texts.join(distinct_pairs, "node"), pivot_texts, ["pivot"], hot_pivots
    )
    is_similar = apply_text_udf(config.verify, "boolean", "text", "pivot_text")
    return text_pairs.where(is_similar).selectExpr("node AS source", "pivot AS target")


def _with_component(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a ``component`` column, defaulting to the node's own id for isolated nodes."""
    joined = df.join(labels, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _filter_multi_component_buckets(
    members: DataFrame, temp_dir: str
) -> tuple[DataFrame, int]:
    """Return the members of multi-component buckets with bucket statistics, and their row count."""
    members = materialize(
        members.select("bucket", "node", "size", "component"), temp_dir
    )
    component_stats = members.groupBy("bucket", "component").agg(
        F.count("*").alias("count"), F.min("size").alias("size")
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.sum("count").alias("members"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
        F.max_by("component", "count").alias("majority"),
        F.min("size").alias("least_size"),
    )
    mixed_buckets = materialize(bucket_stats.where("outsiders > 0"), temp_dir)
    return (
        members.join(mixed_buckets, "bucket"),
        mixed_buckets.agg(F.sum("members")).first()[0] or 0,
    )


def _merge_remaining_components(
    members: DataFrame,
    texts: DataFrame,
    labels: DataFrame,
    config: SimilarityConfig,
    temp_dir: str,
) -> DataFrame:
    """Merge components connected by a similar pair of non-pivot members in the same bucket."""
    non_pivots = _with_component(members.where("members > 2 AND node != pivot"), labels)
    candidates, num_candidates = _filter_multi_component_buckets(non_pivots, temp_dir)
    if num_candidates:
        nodes = broadcast_if_small(
            candidates.select("node", "component").distinct(), num_candidates
        )
        pruned_candidates = _prune_candidates(
            candidates, texts.join(nodes, "node"), config, temp_dir
        )
        candidates, num_candidates = _filter_multi_component_buckets(
            pruned_candidates, temp_dir
        )
    if not num_candidates:
        return labels
    candidate_texts = texts.join(broadcast_if_small(candidates, num_candidates), "node")
    merged_labels = label_components(_tile_links(candidate_texts, config), temp_dir)
    by_component = labels.selectExpr("node AS member", "component AS node")
    relabelled = _with_component(by_component, merged_labels).selectExpr(
        "member AS node", "component"
    )
    return relabelled.union(merged_labels.join(labels, "node", "left_anti"))


def _prune_candidates(
    members: DataFrame, nodes: DataFrame, config: SimilarityConfig, temp_dir: str
) -> DataFrame:
    """Drop members that share too few shingles with all other components combined to match any."""
    shingles = apply_text_udf(
        lambda batch: _view_as_int64(config.elements(batch)).to_arrow(),
        "array<bigint>",
        "text",
    )
    shingle_sets = materialize(
        nodes.select("node", "component", shingles.alias("elements")), temp_dir
    )
    elements = shingle_sets.select(
        "node", "component", F.explode("elements").alias("element")
    )
    element_flags = elements.groupBy("element").agg(
        (F.min("component") < F.max("component")).alias("far")
    )
    shared_elements = materialize(
        element_flags.where("far").select("element"), temp_dir
    )
    overlap_counts = (
        elements.join(shared_elements, "element", "left_semi").groupBy("node").count()
    )
    overlap = F.col("count")
    min_match_size = F.greatest(overlap, "least_size")
    return members.join(overlap_counts, "node").where(
        config.is_enough(overlap, F.col("size"), min_match_size)
    )


def _view_as_int64(sets: RaggedArray) -> RaggedArray:
    return RaggedArray(sets.values.view(np.int64), sets.offsets)


def _tile_links(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return edges between components, found by tiled pairwise comparison within each bucket.

    Members outside the bucket's largest component are compared with every member of the bucket.
    """

    def make_tile(row: Column, column: Column, on_left: bool) -> Column:
        return F.struct(
            row.alias("row"), column.alias("column"), F.lit(on_left).alias("on_left")
        )

    num_rows, num_cols = (
        F.ceil(F.col(name) / config.tile_size) for name in ("outsiders", "members")
    )
    row_idx, col_idx = (
        F.pmod(F.xxhash64("node"), count) for count in (num_rows, num_cols)
    )
    row_tiles = F.transform(
        F.sequence(F.lit(0), num_cols - 1), lambda i: make_tile(row_idx, i, True)
    )
    col_tiles = F.transform(
        F.sequence(F.lit(0), num_rows - 1), lambda i: make_tile(i, col_idx, False)
    )
    tiles = F.when(F.col("component") == F.col("majority"), col_tiles).otherwise(
        F.concat(row_tiles, col_tiles)
    )
    return (
        members.withColumn("text", as_text("text"))
        .select("bucket", "component", "size", "text", F.inline(tiles))
        .groupBy("bucket", "row", "column")
        .applyInArrow(
            lambda tile: _build_tile_spanning_forest(tile, config),
            "source bigint, target bigint",
        )
    )


def _build_tile_spanning_forest(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return a spanning forest over the components connected by a tile's similar pairs."""
    on_left = tile["on_left"].to_numpy()
    left, right = (
        _build_shingle_sets(tile.filter(mask), config) for mask in (on_left, ~on_left)
    )
    is_similar = config.is_enough(
        _compute_intersection_sizes(left, right), left.lengths[:, None], right.lengths
    )
    components, inverse = np.unique_inverse(tile["component"].to_numpy())
    rows, columns = np.nonzero(is_similar)
    roots = components[
        find_roots(len(components), inverse[on_left][rows], inverse[~on_left][columns])
    ]
    return pa.table({"source": components, "target": roots}).filter(components != roots)


def _build_shingle_sets(members: pa.Table, config: SimilarityConfig) -> RaggedArray:
    texts = members["text"].combine_chunks()
    batches = [
        config.elements(texts[rows])
        for rows in iter_slices(8 * members["size"].to_numpy())
    ]
    lengths = np.concatenate([batch.lengths for batch in batches])
    return RaggedArray(
        np.concatenate([batch.values for batch in batches]), lengths_to_offsets(lengths)
    )


def _compute_intersection_sizes(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Compute the intersection size of every left-right pair by multiplying incidence matrices."""
    shared_values = np.intersect1d(left.values, right.values)

    def iter_incidence_blocks(sets: RaggedArray):
        order = np.argsort(sets.values)
        order = order[np.isin(sets.values[order], shared_values)]
        rows = sets.rows()[order]
        columns = np.searchsorted(shared_values, sets.values[order])
        for start in range(0, len(shared_values), _TILE_COLUMNS):
            block = slice(*np.searchsorted(columns, [start, start + _TILE_COLUMNS]))
            matrix = np.zeros(
                (len(sets), min(_TILE_COLUMNS, len(shared_values))), np.float32
            )
            matrix[rows[block], columns[block] - start] = 1
            yield matrix

    products = (
        a @ b.T
        for a, b in zip(iter_incidence_blocks(left), iter_incidence_blocks(right))
    )
    return sum(products, np.zeros((len(left), len(right))))
