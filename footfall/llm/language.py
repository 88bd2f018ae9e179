"""Language identification with a nearest-centroid classifier.

Each text is encoded as an L2-normalised TF-IDF vector of hashed character bigrams and trigrams.
Spherical k-means fits several centroids per language, so a language can span multiple scripts or
styles. A text is assigned the language of the centroid with the highest cosine similarity, and is
rejected if that similarity is too low.

Training reads a bounded sample and clusters each language in a separate task. Prediction runs in a
single pass without a shuffle, and the model size is independent of the corpus size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import arrays, vectors
from footfall.llm.batches import apply_text_udf, to_struct_array
from footfall.llm.selection import sample_training_docs
from footfall.storage import materialize, temporary_folder

UNDETERMINED = "und"
MIN_COSINE_SIMILARITY = 0.4

_NGRAM_SIZES = (2, 3)
_HASH_BITS = 13
_NUM_FEATURES = 1 << _HASH_BITS
_KMEANS_ITERATIONS = 8


@dataclass(frozen=True)
class LanguageModel:
    """A nearest-centroid language classifier, stored as one row per centroid.

    Sampling noise gives short texts a low similarity to every centroid. A typical text with ``n``
    n-grams has a cosine similarity of about ``sqrt(n / (n + spread))`` to its own centroid, so the
    rejection threshold is scaled by that value.
    """

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    spreads: np.ndarray

    def predict(self, texts: pa.Array, min_similarity: float) -> pa.StructArray:
        """Return a struct of ``language``, ``score`` and ``rejected`` for each text."""
        counts = gram_counts(texts)
        # Add a zero centroid for UNDETERMINED. argmax only selects it if there are no others.
        similarities = np.pad(
            vectors.compute_tf_idf(counts, self.idf) @ self.centroids.T,
            [(0, 0), (0, 1)],
        )
        num_ngrams = counts.sum(axis=1)
        nearest = np.where(
            num_ngrams > 0, similarities.argmax(axis=1), len(self.languages)
        )
        score = similarities.max(axis=1).clip(0, 1).round(9)
        expected_score = np.sqrt(
            num_ngrams / (num_ngrams + np.append(self.spreads, 1)[nearest])
        )
        return to_struct_array(
            language=pa.array([*self.languages, UNDETERMINED]).take(nearest),
            score=score,
            rejected=(nearest == len(self.languages))
            | (score < min_similarity * expected_score),
        )


def gram_counts(texts: pa.Array) -> np.ndarray:
    """Count the hashed character n-grams in each text. Texts without letters get all zeros."""
    letters, _ = arrays.plain_words(texts, arrays.SYMBOL, arrays.DIGIT)
    row_offsets = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _HASH_BITS, letters.lengths
    )
    discard_bin = len(texts) * _NUM_FEATURES
    multiplier = np.uint32(arrays.GOLDEN_RATIO_64 >> 32)
    hashes, bins = letters.values * multiplier, []
    for size in _NGRAM_SIZES:
        hashes = ((hashes[:-1] >> 7) ^ letters.values[size - 1 :]) * multiplier
        bins.append(row_offsets[: len(hashes)] + (hashes >> (32 - _HASH_BITS)))
        boundary_idx = (letters.offsets[1:, None] - np.arange(1, size)).ravel()
        bins[-1][
            boundary_idx[(boundary_idx >= 0) & (boundary_idx < len(hashes))]
        ] = discard_bin
    counts = np.bincount(np.concatenate(bins), minlength=discard_bin)[:discard_bin]
    counts = counts.reshape(len(texts), _NUM_FEATURES)
    counts[~pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)] = 0
    return counts


def _fit_spherical_kmeans(points: np.ndarray, max_centroids: int) -> np.ndarray:
    """Cluster unit vectors with spherical k-means and return up to ``max_centroids`` centroids."""
    seed_indices = np.random.default_rng(0).permutation(len(points))[:max_centroids]
    centroids = points[seed_indices]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = (points @ centroids.T).argmax(axis=1)
        membership = (np.unique(assignments)[:, None] == assignments).astype(
            points.dtype
        )
        centroids = vectors.l2_normalise(membership @ points)
    return centroids


def _fit_language(examples: pa.Table, idf: np.ndarray, max_centroids: int) -> pa.Table:
    counts = vectors.to_dense(examples.sort_by("doc_id"), _NUM_FEATURES)
    features = vectors.compute_tf_idf(counts, idf)
    centroids = _fit_spherical_kmeans(features, max_centroids)
    similarities = (features @ centroids.T).max(axis=1).clip(1e-6, 1)
    spread = float(np.median(counts.sum(axis=1) * (1 / similarities**2 - 1)))
    return pa.table(
        {
            "language": [examples["label"][0].as_py()] * len(centroids),
            "centroid": pa.array(list(centroids)),
            "spread": [spread] * len(centroids),
        }
    )


def fit_languages(
    docs: DataFrame, examples_per_language: int = 1000, centroids_per_language: int = 4
) -> LanguageModel:
    """Train a language classifier, using the ``lang`` column of ``docs`` as the label.

    At most ``examples_per_language`` documents are sampled per language. Documents with no id, no
    language or no letters are skipped. If none remain, the model rejects every text.
    """
    labels = docs.select("doc_id", F.col("lang").cast("string").alias("label"))
    sample = sample_training_docs(docs, labels, examples_per_language, per_label=True)
    counts = apply_text_udf(
        lambda texts: vectors.to_sparse(gram_counts(texts)),
        vectors.SPARSE_COUNTS_SCHEMA,
        "text",
    )
    features = sample.select("doc_id", "label", counts.alias("grams"))
    with temporary_folder(docs.sparkSession) as temp_dir:
        examples = materialize(features.select("doc_id", "label", "grams.*"), temp_dir)
        examples = examples.where(F.size("terms") > 0)
        doc_frequencies = np.zeros(_NUM_FEATURES)
        for term, count in (
            examples.select(F.explode("terms")).groupBy("col").count().collect()
        ):
            doc_frequencies[term] = count
        idf = vectors.compute_idf(doc_frequencies, examples.count())
        centroids_df = examples.groupBy("label").applyInArrow(
            lambda group: _fit_language(group, idf, centroids_per_language),
            "language string, centroid array<float>, spread double",
        )
        table = centroids_df.toArrow().sort_by("language")
    centroids = pc.list_flatten(table["centroid"]).to_numpy().reshape(-1, _NUM_FEATURES)
    return LanguageModel(
        idf,
        table["language"].to_pylist(),
        centroids.astype(float),
        table["spread"].to_numpy(),
    )


def _predict_language(model: LanguageModel, min_similarity: float) -> Column:
    broadcast_model = SparkSession.active().sparkContext.broadcast(model)
    return apply_text_udf(
        lambda texts: broadcast_model.value.predict(texts, min_similarity),
        "language string, score double, rejected boolean",
        "text",
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_similarity: float = MIN_COSINE_SIMILARITY
) -> DataFrame:
    """Return each ``doc_id`` with its predicted ``language``, ``score`` and ``rejected`` flag.

    The score is the cosine similarity to the nearest centroid, with ties broken alphabetically by
    language. A text is rejected if its score is below ``min_similarity`` times the expected score
    for its length. Texts without letters, including null and empty texts, are rejected with
    language ``und`` and score 0. The output has one row per input row.
    """
    predictions = docs.select(
        "doc_id", _predict_language(model, min_similarity).alias("verdict")
    )
    return predictions.select("doc_id", "verdict.*")


def keep_known_languages(
    docs: DataFrame, model: LanguageModel, min_similarity: float = MIN_COSINE_SIMILARITY
) -> DataFrame:
    """Filter out the rows that :func:`identify_languages` rejects, preserving all columns."""
    return docs.where(~_predict_language(model, min_similarity)["rejected"])
