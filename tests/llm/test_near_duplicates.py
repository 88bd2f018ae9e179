import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from footfall.llm import bag_minhash, near_duplicates
from footfall.llm.arrays import RaggedArray, mix64, lengths_to_offsets
from footfall.llm.near_duplicates import SimilarityConfig, cluster_near_duplicates
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    prose,
    perturb_text,
    to_string_array,
    table,
)


def make_bags(*weights):
    elements = mix64(np.arange(1, len(weights[0]) + 1, dtype=np.uint64))
    bags = [np.sort(np.repeat(elements, counts)) for counts in weights]
    return RaggedArray(np.concatenate(bags), lengths_to_offsets([*map(len, bags)]))


def reference_clusters(texts, is_candidate_pair=lambda i, j: True):
    words = [(text or "").lower().split() for text in texts]
    bags = [
        Counter(tuple(w[start : start + 5]) for start in range(max(len(w) - 4, 1)))
        for w in words
    ]
    cluster_ids = list(range(len(texts)))
    for (i, bag_a), (j, bag_b) in combinations(enumerate(bags), 2):
        if 5 * (bag_a & bag_b).total() >= 4 * (
            bag_a | bag_b
        ).total() and is_candidate_pair(i, j):
            target_id, source_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                target_id if cluster_id == source_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


@pytest.mark.parametrize(
    "first, second",
    [
        ([1], [3]),
        ([5, 0], [7, 1]),
        ([1000, 3, 0], [700, 3, 90]),
        ([1] * 900 + [0] * 100, [0] * 100 + [1] * 900),
        ([1, 2, 3, 6, 11] * 40, [2, 2, 5, 3, 9] * 40),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(first, second):
    num_slots = 20_000
    signature_a, signature_b = bag_minhash.compute_signatures(
        make_bags(first, second), num_slots
    )
    similarity = np.minimum(first, second).sum() / np.maximum(first, second).sum()
    assert (signature_a == signature_b).mean() == pytest.approx(
        similarity, abs=2 / num_slots**0.5
    )


def test_signatures_depend_only_on_bag_contents():
    first, second = np.random.default_rng(1).integers(0, 9, (2, 60))
    signature_a, signature_b, union_signature = bag_minhash.compute_signatures(
        make_bags(first, second, np.fmax(first, second)), 125
    )
    assert (np.minimum(signature_a, signature_b) == union_signature).all()
    assert (bag_minhash.compute_signatures(make_bags(first), 125) == signature_a).all()
    assert np.isfinite(union_signature).all()


def test_clusters_match_all_pairs_reference(spark, as_if_huge):
    rng = random.Random(3)
    passage = prose("shared", 100)
    texts = [perturb_text(prose(i % 8, 120), rng.randrange(5), i) for i in range(120)]
    texts += [f"{passage} {prose(i, rng.randrange(4, 60), 'east')}" for i in range(60)]
    texts += ["go on and on we " * repeats for repeats in (10, 11, 20, 24, 40)]
    texts += [prose(0, 120).upper(), *EDGE_CASE_TEXTS[:8]]
    rng.shuffle(texts)
    actual = collect_sorted(
        cluster_near_duplicates(
            make_documents(spark, texts), SimilarityConfig(tile_size=4)
        )
    )
    assert [row.class_id for row in actual] == reference_clusters(texts)
    assert all(row.is_duplicate == (row.class_id < row.doc_id) for row in actual)


def test_tiling_finds_pairs_that_do_not_match_pivot(spark):
    passage = prose("shared", 200)
    suffixes = [prose(i // 3, 70, "south") for i in range(36)]
    texts = [passage] + [
        f"{passage} {perturb_text(suffix, 1, i)}" for i, suffix in enumerate(suffixes)
    ]
    config = SimilarityConfig(bands=1, band_slots=1, tile_size=5)
    buckets = config.sketch(to_string_array(texts)).field("buckets").to_pylist()
    expected = reference_clusters(texts, lambda i, j: buckets[i] == buckets[j])
    assert (
        buckets.count(buckets[0]) > 15
        and expected.count(0) == 1
        and len(set(expected)) < 20
    )
    actual = collect_sorted(
        cluster_near_duplicates(make_documents(spark, texts), config)
    )
    assert [row.class_id for row in actual] == expected


def test_shared_passage_and_large_cluster_do_not_trigger_tiling(spark, monkeypatch):
    monkeypatch.delattr(near_duplicates, "_tile_links")
    texts = [f"{prose('shared', 100)} {prose(i, 30, 'east')}" for i in range(300)]
    texts += [perturb_text(prose("copied", 300), 1, i) for i in range(300)]
    actual = collect_sorted(cluster_near_duplicates(make_documents(spark, texts)))
    assert [row.class_id for row in actual] == [*range(300)] + [300] * 300


def test_fragment_as_pivot_does_not_trigger_tiling(spark, monkeypatch):
    monkeypatch.delattr(near_duplicates, "_tile_links")
    base_text = prose("copied", 300)
    config = SimilarityConfig(bands=1, band_slots=1)
    fragments = [
        " ".join(base_text.split()[part]) for part in (slice(200), slice(100, None))
    ]
    texts = [f"{base_text} {i}" for i in range(100)]
    buckets = (
        config.sketch(to_string_array([*fragments, *texts]))
        .field("buckets")
        .to_pylist()
    )
    texts = [text for text, bucket in zip(texts, buckets[2:]) if bucket == buckets[2]]
    docs = make_documents(spark, [fragments[buckets.index(buckets[2])], *texts])
    actual = collect_sorted(cluster_near_duplicates(docs, config))
    assert [row.class_id for row in actual] == [0] + [1] * len(texts)


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_handled(spark):
    words = [f"w{i}" for i in range(14)]
    rows = [
        (1, " ".join(words[:12])),
        (2, " ".join(words)),
        (3, " ".join(words[3:])),
        (4, "said twice"),
        (4, "said twice"),
        (None, "said twice"),
        (5, None),
        (6, ""),
    ]
    docs = table(spark, "doc_id long, text string", rows).selectExpr(
        "1 AS node", "*", "2 AS size"
    )
    actual = collect_sorted(cluster_near_duplicates(docs))
    assert [row.class_id for row in actual] == [1, 1, 3, 4, 4, 5, 5, None]
    deduplicated_docs = near_duplicates.drop_near_duplicates(docs)
    assert deduplicated_docs.columns == docs.columns
    assert [row.doc_id for row in collect_sorted(deduplicated_docs)] == [
        1,
        3,
        4,
        5,
        None,
    ]
