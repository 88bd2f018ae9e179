import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from footfall.llm import arrays, fingerprints
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    prose,
    to_string_array,
    table,
)


def reference_winnow(text, gram_size, window_size):
    normalized_chars = [
        (i, char.lower()) for i, char in enumerate(text) if not char.isspace()
    ]
    if not normalized_chars:
        return []
    hashes = []
    for start in range(max(len(normalized_chars) - gram_size + 1, 1)):
        chars = enumerate(normalized_chars[start : start + gram_size], 1)
        value = sum(
            ord(char) * int(arrays.GOLDEN_RATIO_64) ** power
            for power, (_, char) in chars
        )
        hashes.append(int(arrays.mix64(np.array([value % 2**64], np.uint64))[0]))
    selected_indices = {
        min(
            range(len(hashes))[start : start + window_size],
            key=lambda i: (hashes[i] >> 32, -i),
        )
        for start in range(max(len(hashes) - window_size + 1, 1))
    }
    return [(hashes[i], normalized_chars[i][0]) for i in sorted(selected_indices)]


small_alphabet_texts = st.text("abB é\n😀", max_size=40)


@given(st.lists(small_alphabet_texts, max_size=6), st.integers(1, 6), st.integers(1, 9))
def test_selects_rightmost_minimum_of_each_window(texts, gram_size, window_size):
    for text, actual in zip(
        texts,
        fingerprints.winnow(to_string_array(texts), gram_size, window_size).to_pylist(),
    ):
        unsigned_hashes = [value % 2**64 for value in actual["hashes"]]
        assert list(zip(unsigned_hashes, actual["positions"])) == reference_winnow(
            text, gram_size, window_size
        )


def test_locates_shared_passage_at_guarantee_threshold(spark):
    length = fingerprints.GRAM_SIZE + fingerprints.WINDOW_SIZE - 1
    passages = [
        prose(seed, language="east").replace(" ", "")[:length] for seed in range(30)
    ]
    pairs = [
        (
            f"{prose(i, i)} {passage}{prose(0, 5)}",
            f"{prose(i, 9, 'south')}{' '.join(passage)}",
        )
        for i, passage in enumerate(passages)
    ]
    fingerprints_df = table(spark, "a string, b string", pairs).select(
        "*",
        fingerprints.fingerprint("a").alias("x"),
        fingerprints.fingerprint("b").alias("y"),
    )
    matches = fingerprints.shared_positions(F.col("x"), F.col("y"))
    for a, b, positions in fingerprints_df.select("a", "b", matches).collect():
        assert positions
        for offset_a, offset_b in positions:
            suffix_a = a[offset_a:].replace(" ", "")
            suffix_b = b[offset_b:].replace(" ", "")
            assert (
                suffix_a[: fingerprints.GRAM_SIZE] == suffix_b[: fingerprints.GRAM_SIZE]
            )


def test_jaccard_similarity_reflects_text_overlap(spark):
    text = prose(1, 600)
    other = prose(2, 600, "south")
    pairs = [
        (text, text.upper()),
        (text, text + other),
        (text, other),
        (None, ""),
        (text, None),
    ]
    fingerprints_df = table(spark, "a string, b string", pairs).select(
        fingerprints.fingerprint("a").alias("x"),
        fingerprints.fingerprint("b").alias("y"),
    )
    actual = [
        row[0]
        for row in fingerprints_df.select(
            fingerprints.jaccard_similarity(fingerprints_df.x, fingerprints_df.y)
        ).collect()
    ]
    assert [round(value, 1) for value in actual] == [1, 0.5, 0, 1, 0]


def test_edge_case_fingerprints_are_independent_of_batching(spark):
    actual = collect_sorted(
        fingerprints.fingerprint_documents(make_documents(spark, EDGE_CASE_TEXTS))
    )
    assert [len(row.hashes) for row in actual[:7]] == [0, 0, 0, 0, 1, 1, 1]
    for text, row in zip(EDGE_CASE_TEXTS, actual):
        unbatched = fingerprints.winnow(
            to_string_array([text]), fingerprints.GRAM_SIZE, fingerprints.WINDOW_SIZE
        )
        assert unbatched.to_pylist() == [
            {"hashes": row.hashes, "positions": row.positions}
        ]
