"""Connected components of document links, in fewer iterations than plain graph contraction."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.llm.arrays import mix64
from footfall.operators.graphs import connected_components
from footfall.session import add_package_to_worker_path

_MAX_BUFFERED_BATCHES = 100
# With a fixed seed, the label with the minimum hash keeps propagating, so a star of duplicates
# contracts in two iterations. Reseeding periodically keeps long chains shrinking.
_PASSES_PER_DRAW = 4


def find_roots(node_count: int, sources: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the smallest node id in the component of each node ``0, 1, ...``."""
    roots = np.arange(node_count)
    while ((src_roots := roots[sources]) != (dst_roots := roots[targets])).any():
        np.minimum.at(
            roots, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _propose_local_labels(links: DataFrame, iteration: int) -> DataFrame:
    """Propose each node's label: the minimum-hash node reachable in a bounded chunk of links."""

    def propose_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _MAX_BUFFERED_BATCHES)):
            endpoints = np.concatenate(pa.concat_batches(chunk).columns)
            hashes = np.unique_all(
                mix64(mix64(endpoints.view(np.uint64)) + seed).view(np.int64)
            )
            roots = find_roots(
                len(hashes.values), *hashes.inverse_indices.reshape(2, -1)
            )
            nodes = endpoints[hashes.indices]
            yield pa.record_batch([nodes, nodes[roots], hashes.values[roots]], columns)

    columns = ["node", "offer", "draw"]
    seed = iteration // _PASSES_PER_DRAW
    add_package_to_worker_path(links.sparkSession)
    return links.mapInArrow(
        propose_labels, ", ".join(f"{name} bigint" for name in columns)
    )


def label_components(links: DataFrame, folder: str) -> DataFrame:
    """Label each ``node`` in ``source, target`` links with its ``component`` (a member's id)."""
    return connected_components(links, folder, _propose_local_labels)
