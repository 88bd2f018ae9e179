"""Document quality scoring with a weighted k-nearest-neighbours classifier.

The features are words, word shapes and shape bigrams. Shape features make low-quality texts of the
same type look similar regardless of vocabulary. Latent semantic analysis (LSA), fitted on the
labelled examples, reduces the TF-IDF vectors to low-dimensional embeddings. The example embeddings
are broadcast, and documents are compared with all of them in batches.

Scoring runs in a single pass without a shuffle. At most ``max_examples`` embeddings are broadcast.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import arrays, vectors
from footfall.llm.batches import apply_text_udf
from footfall.llm.selection import sample_training_docs

QUALITY_THRESHOLD = 0.5

# Words, shapes and shape bigrams are hashed into separate feature ranges.
_TERM_BUCKET_COUNTS = (1024, 512, 256)
_NUM_FEATURES = sum(_TERM_BUCKET_COUNTS)
_LENGTH_CLASSES = np.array([0, 0, 1, 2, 3, 3, 4, 4, 4, 5, 5, 5, 5, 6], np.uint64)
_BLOCK_ROWS = 32
_POWER_ITERATIONS = 3
_EPSILON = 1e-9


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model holding the LSA ``axes`` and normalised embeddings of labelled ``examples``."""

    idf: np.ndarray
    axes: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return each text's L2-normalised LSA embedding, or a zero vector if it has no words."""
        return vectors.l2_normalise(
            vectors.compute_tf_idf(term_counts(texts), self.idf) @ self.axes
        )

    def score(self, texts: pa.Array, neighbours: int) -> pa.Array:
        """Return the similarity-weighted fraction of each text's neighbours labelled as good."""
        embeddings = self.embed(texts)
        scores = np.full(len(texts), QUALITY_THRESHOLD)
        if len(self.labels):
            for start in range(0, len(embeddings), _BLOCK_ROWS):
                block = slice(start, start + _BLOCK_ROWS)
                scores[block] = self._vote(
                    embeddings[block], min(neighbours, len(self.labels))
                )
        return pa.array(scores.round(9))

    def _vote(self, embeddings: np.ndarray, neighbours: int) -> np.ndarray:
        similarities = embeddings @ self.examples.T
        kth_similarity = np.partition(similarities, -neighbours, axis=1)[:, -neighbours]
        cutoff = np.maximum(kth_similarity - _EPSILON, _EPSILON)
        rows, neighbour_idx = np.divmod(
            np.flatnonzero(similarities >= cutoff[:, None]), len(self.labels)
        )
        weights = similarities[rows, neighbour_idx]
        positive_weight = np.bincount(
            rows, weights * self.labels[neighbour_idx], len(embeddings)
        )
        return positive_weight / np.maximum(
            np.bincount(rows, weights, len(embeddings)), _EPSILON
        )


def term_counts(texts: pa.Array) -> np.ndarray:
    """Count the hashed words, word shapes and shape bigrams in each text.

    Bigrams use a coarse shape, which encodes the classes of a word's first and last characters and
    whether it repeats the previous word. The full shape adds the class of the second character, the
    bucketed word length and the trailing symbol, if any.
    """
    words = arrays.Words.of(texts)
    hashes = words.hashes.values
    rows = words.hashes.rows()
    has_previous = np.diff(rows, prepend=-1) == 0
    is_repeat = has_previous & (hashes == np.roll(hashes, 1))
    first_kind, second_kind, last_kind = (
        arrays.character_kinds()
        .take(words.characters.take(positions))
        .astype(np.uint64)
        for positions in (words.starts, words.starts + 1, words.ends - 1)
    )
    trailing_symbol = words.characters.take(words.ends - 1) * (
        last_kind == arrays.SYMBOL
    ).astype(np.uint64)
    length_class = _LENGTH_CLASSES.take(words.ends - words.starts, mode="clip")
    coarse_shape = is_repeat | first_kind << 1 | last_kind << 4 | 1 << 7
    shape = coarse_shape | second_kind << 8 | length_class << 11 | trailing_symbol << 14
    shape_bigram = coarse_shape | (np.roll(coarse_shape, 1) * has_previous) << 8

    def count_terms(terms: np.ndarray, num_buckets: int) -> np.ndarray:
        bins = rows * num_buckets + (terms & (num_buckets - 1)).astype(np.int64)
        return np.bincount(bins, minlength=len(texts) * num_buckets).reshape(
            len(texts), num_buckets
        )

    return np.hstack(
        [
            *map(
                count_terms,
                (hashes, arrays.mix64(shape), arrays.mix64(shape_bigram)),
                _TERM_BUCKET_COUNTS,
            )
        ]
    )


def _compute_svd_components(features: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the top right singular vectors as columns, using randomised subspace iteration."""
    basis = np.random.default_rng(0).standard_normal(
        (_NUM_FEATURES, dimensions + 16), np.float32
    )
    for _ in range(_POWER_ITERATIONS):
        basis = np.linalg.qr(features.T @ (features @ basis)).Q
    rotation = np.linalg.svd(features @ basis, full_matrices=False).Vh
    return basis @ rotation[:dimensions].T


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8000, dimensions: int = 32
) -> QualityModel:
    """Train on at most ``max_examples`` documents whose ``quality`` in ``labels`` is 0 or 1.

    Other label values, null labels and labels for unknown documents are skipped. Duplicate labels
    count once, and a document with conflicting labels becomes an example of both classes.
    """
    valid_labels = (
        labels.select("doc_id", F.col("quality").cast("int").alias("label"))
        .where(F.col("label").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    counts = apply_text_udf(
        lambda texts: vectors.to_sparse(term_counts(texts)),
        vectors.SPARSE_COUNTS_SCHEMA,
        "text",
    )
    sample = (
        sample_training_docs(docs, valid_labels, max_examples, per_label=False)
        .select("doc_id", "label", counts.alias("found"))
        .select("doc_id", "label", "found.*")
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("label", "ascending")])
    )
    features = vectors.to_dense(sample, _NUM_FEATURES)
    idf = vectors.compute_idf(np.count_nonzero(features, axis=0), len(features))
    features = vectors.compute_tf_idf(features, idf)
    components = _compute_svd_components(features, dimensions)
    embeddings = vectors.l2_normalise((features @ components).astype(float))
    return QualityModel(
        idf, components.astype(float), embeddings, sample["label"].to_numpy()
    )


def _predict_quality(model: QualityModel, neighbours: int) -> Column:
    broadcast_model = SparkSession.active().sparkContext.broadcast(model)
    return apply_text_udf(
        lambda texts: broadcast_model.value.score(texts, neighbours), "double", "text"
    )


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 7
) -> DataFrame:
    """Return each ``doc_id`` with a quality ``score`` from 0 to 1, where higher is better.

    The score is the mean label of the ``neighbours`` nearest examples, including ties at the
    cutoff, weighted by cosine similarity. Null texts, empty texts and texts with no similar example
    score 0. A model without examples scores every text 0.5. The output has one row per input row.
    """
    return docs.select("doc_id", _predict_quality(model, neighbours).alias("score"))


def keep_good_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 7
) -> DataFrame:
    """Keep the rows with a :func:`score_quality` score of at least 0.5, preserving all columns."""
    return docs.where(_predict_quality(model, neighbours) >= QUALITY_THRESHOLD)
