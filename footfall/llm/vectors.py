"""Hashed term counts and TF-IDF vectors shared by both classifiers."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.arrays import RaggedArray
from footfall.llm.batches import to_struct_array

SPARSE_COUNTS_SCHEMA = "terms array<smallint>, counts array<float>"


def to_sparse(counts: np.ndarray) -> pa.StructArray:
    """Convert a term count matrix to one ``SPARSE_COUNTS_SCHEMA`` struct per row."""
    rows, terms = np.nonzero(counts)
    offsets = np.searchsorted(rows, np.arange(len(counts) + 1))
    return to_struct_array(
        terms=RaggedArray(terms.astype(np.int16), offsets).to_arrow(),
        counts=RaggedArray(counts[rows, terms].astype(np.float32), offsets).to_arrow(),
    )


def to_dense(table: pa.Table, num_features: int) -> np.ndarray:
    """Convert a table's ``SPARSE_COUNTS_SCHEMA`` columns to a dense matrix."""
    counts = np.zeros((len(table), num_features), np.float32)
    rows = pc.list_parent_indices(table["terms"]).to_numpy()
    terms = pc.list_flatten(table["terms"]).to_numpy()
    counts[rows, terms] = pc.list_flatten(table["counts"]).to_numpy()
    return counts


def compute_idf(doc_frequencies: np.ndarray, num_docs: int) -> np.ndarray:
    """Return the smoothed inverse document frequency of each term."""
    return 1 + np.log((1 + num_docs) / (1 + doc_frequencies))


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm in place. All-zero rows are unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    vectors *= (1 / np.where(norms > 0, norms, 1))[:, None]
    return vectors


def compute_tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return L2-normalised TF-IDF vectors with square-root term frequency scaling."""
    vectors = np.sqrt(counts)
    vectors *= idf
    return l2_normalise(vectors)
