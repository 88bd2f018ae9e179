"""Graph algorithms implemented as iterative joins.

Nodes are ``bigint`` ids, and edges have a ``source`` and a ``target``. Iterations are checkpointed
to the shared work folder, so losing an executor recomputes at most one step. High-degree nodes are
salted in joins and partially aggregated before the shuffle in aggregations.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from footfall.operators.skew import HotKeys, find_hot_keys, lookup, salted_join
from footfall.storage import materialize, temporary_folder

_TELEPORT_NODE = -1
_ITERATIONS_PER_WRITE = 5
# Broadcasts accumulate across iterations, so larger frontiers use a shuffle join.
_MAX_BROADCAST_FRONTIER = 5_000


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, max_labels: int
) -> DataFrame:
    """Replace each node in ``column`` with its ``component`` from ``labels``, if present."""
    mapping = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    joined = lookup(df, mapping, [column], "left", table_rows=max_labels)
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")


def _propose_neighbour_labels(edges: DataFrame, seed: int) -> DataFrame:
    """For each edge, propose the endpoint with the smaller hash as the label of both endpoints."""

    def node_hash(node: str) -> Column:
        return F.xxhash64(node, F.lit(seed))

    label = F.when(
        node_hash("source") < node_hash("target"), F.col("source")
    ).otherwise(F.col("target"))
    proposals = edges.select(F.explode(F.array("source", "target")), label).toDF(
        "node", "offer"
    )
    return proposals.withColumn("draw", node_hash("offer"))


def connected_components(
    edges: DataFrame,
    result_folder: str | None = None,
    propose_labels: Callable[[DataFrame, int], DataFrame] = _propose_neighbour_labels,
) -> DataFrame:
    """Assign a ``component`` label to every ``node`` of an undirected graph.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration relabels nodes
    from their neighbours and drops the resulting self-loops. The graph shrinks geometrically, so
    even a long chain needs only a logarithmic number of iterations. Each label is the id of a node
    in the component. The result is stored in ``result_folder`` or a new work folder.

    ``propose_labels`` takes the edges and a seed and returns rows of ``node, offer, draw``. Each
    node takes the candidate label (``offer``) with the smallest sort key (``draw``).
    """
    with temporary_folder(edges.sparkSession) as folder:
        remaining = materialize(edges.select("source", "target").distinct(), folder)
        mappings = []
        while edge_count := remaining.count():
            proposals = propose_labels(remaining, len(mappings)).groupBy("node")
            mapping = materialize(
                proposals.agg(F.min_by("offer", "draw").alias("component")), folder
            )
            mappings.append((mapping, 2 * edge_count))
            for endpoint in ("source", "target"):
                remaining = _relabel(remaining, endpoint, *mappings[-1])
            remaining = materialize(
                remaining.where("source != target").distinct(), folder
            )

        labels, max_labels = remaining.toDF("node", "component"), 0
        for mapping, max_rows in reversed(mappings):
            labels, max_labels = (
                _relabel(mapping, "component", labels, max_labels),
                max_rows,
            )
        return materialize(labels.select("node", "component"), result_folder)


def compute_hop_distances(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``start_nodes`` with its minimum hop count as ``depth``.

    Nodes whose depth just improved propagate it along their edges until convergence. That advances
    only one hop per iteration, so nodes with a single predecessor also use pointer jumping: each
    keeps a shortcut from an ``ancestor`` that is ``hops`` edges back, doubling its length until it
    reaches the head of the chain. A chain of n nodes, such as a crawler produces, then takes about
    log n iterations.
    """
    edge_pairs = edges.select("source", "target")
    seeds = start_nodes.selectExpr("node AS target", "0L AS depth")
    is_chain_node = F.isnull(F.min("depth")) & (F.min("source") == F.max("source"))
    initial_nodes = (
        edge_pairs.unionByName(seeds, allowMissingColumns=True)
        .groupBy(F.col("target").alias("node"))
        .agg(
            F.min("depth").alias("depth"),
            F.when(is_chain_node, F.min("source")).alias("ancestor"),
        )
        .selectExpr("*", "1L AS hops", "depth IS NOT NULL AS improved")
    )
    hot_keys = find_hot_keys(edge_pairs, ["source"])
    with temporary_folder(edges.sparkSession) as folder:
        nodes, counts = _materialize_with_counts(initial_nodes, folder)
        while counts["improved"]:
            nodes, counts = _materialize_with_counts(
                _relax_edges(nodes, counts, edge_pairs, hot_keys), folder
            )
        return materialize(nodes.where(F.isnotnull("depth")).select("node", "depth"))


def _materialize_with_counts(
    nodes: DataFrame, folder: str
) -> tuple[DataFrame, dict[str, int]]:
    observation = Observation()
    counts = F.count("*").alias("nodes"), F.count_if("improved").alias("improved")
    return materialize(nodes.observe(observation, *counts), folder), observation.get


def _relax_edges(
    nodes: DataFrame, counts: dict[str, int], edges: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Propagate new depths along edges and all depths along shortcuts, then extend shortcuts."""
    sources = nodes.withColumnRenamed("node", "source")
    frontier = sources.where("improved").select("source", "depth")
    if counts["improved"] <= _MAX_BROADCAST_FRONTIER:
        out_edges = lookup(
            edges, frontier, ["source"], table_rows=counts["improved"], hot=hot_keys
        )
    else:
        out_edges = lookup(edges, frontier.hint("merge"), ["source"], hot=hot_keys)

    shortcuts = nodes.selectExpr(
        "ancestor AS source", "node AS target", "hops AS length"
    ).dropna()
    # Cap the shortcut length, which would grow indefinitely on a cycle of single-predecessor nodes.
    can_extend = f"ancestor IS NOT NULL AND length + hops < {counts['nodes']}"
    jumps = lookup(shortcuts, sources.hint("merge"), ["source"]).selectExpr(
        "target AS node",
        "depth + length AS offer",
        f"if({can_extend}, ancestor, source) AS ancestor",
        f"if({can_extend}, length + hops, length) AS hops",
    )
    return (
        out_edges.selectExpr("target AS node", "depth + 1 AS offer")
        .unionByName(jumps, allowMissingColumns=True)
        .unionByName(nodes.select("node", "depth"), allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("offer", "depth", "ancestor", "hops")
            )
        )
        .selectExpr(
            "node",
            "least(offer, depth) AS depth",
            "ancestor",
            "hops",
            "least(offer, depth) IS DISTINCT FROM depth AS improved",
        )
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Score every ``node`` by a fixed number of PageRank iterations over edges with a ``weight``.

    Node ids must be non-negative. Scores are initialised uniformly and always sum to 1, because
    dangling nodes (those without outgoing edges) distribute their score across all nodes.
    """
    node_count = nodes.count()
    scores = nodes.select("node", F.lit(1 / max(node_count, 1)).alias("score"))
    if node_count == 0:
        return scores
    with temporary_folder(nodes.sparkSession) as folder:
        transitions, teleport = _build_transition_matrix(
            nodes, node_count, edges, damping, folder
        )
        scores = scores.unionByName(teleport)
        hot_keys = find_hot_keys(transitions, ["source"])
        for iteration in range(iterations):
            if iteration and iteration % _ITERATIONS_PER_WRITE == 0:
                scores = materialize(scores, folder)
            # A shuffle join lets iterations between checkpoints reuse one shuffle of the matrix.
            source_scores = scores.withColumnRenamed("node", "source").hint(
                "shuffle_hash"
            )
            scores = (
                salted_join(transitions, source_scores, ["source"], hot_keys)
                .groupBy(F.col("target").alias("node"))
                .agg(F.sum(F.col("score") * F.col("share")).alias("score"))
            )
        return materialize(scores).where(F.col("node") != _TELEPORT_NODE)


def _build_transition_matrix(
    nodes: DataFrame, node_count: int, edges: DataFrame, damping: float, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Build a sparse matrix of ``share`` values that represents a full PageRank iteration.

    A virtual teleport node holds the score that the next iteration distributes uniformly:
    ``1 - damping`` plus ``damping`` times the score of the dangling nodes. This is linear in the
    previous scores, so the teleport node receives it through its own edges, avoiding a global sum
    in each iteration. Returns the matrix and the teleport node's initial score.
    """
    out_weights = materialize(
        edges.groupBy("source").agg(F.sum("weight").alias("outgoing")), folder
    )
    source_count = out_weights.count()
    dangling_fraction = 1 - source_count / node_count
    damped_edges = lookup(
        edges, out_weights, ["source"], table_rows=source_count
    ).select(
        "source",
        "target",
        (damping * F.col("weight") / F.col("outgoing")).alias("share"),
    )
    non_dangling = out_weights.select(F.col("source").alias("target"))
    edges_to_dangling = lookup(
        damped_edges, non_dangling, ["target"], "left_anti", table_rows=source_count
    )

    teleport = F.lit(_TELEPORT_NODE).cast("bigint")
    one_row = nodes.sparkSession.range(1, numPartitions=1)
    transitions = (
        damped_edges.union(
            edges_to_dangling.select("source", teleport, damping * F.col("share"))
        )
        .union(nodes.select("node", teleport, F.lit(1 - damping)))
        .union(nodes.select(teleport, "node", F.lit(1 / node_count)))
        .union(one_row.select(teleport, teleport, F.lit(damping * dangling_fraction)))
        .groupBy("source", "target")
        .agg(F.sum("share").alias("share"))
    )
    initial_score = F.lit(1 - damping + damping * dangling_fraction)
    return materialize(transitions, folder), one_row.select(
        teleport.alias("node"), initial_score.alias("score")
    )
