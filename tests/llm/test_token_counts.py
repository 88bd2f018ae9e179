import math

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers.models import Unigram

from footfall.llm import token_counts
from footfall.llm.corpus import get_tokenizer_path
from footfall.llm.queries import SENTENCEPIECE_MODEL_FILE
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents,
    collect_sorted,
    prose,
    to_string_array,
)


def reference_segment(text, pieces):
    """Run Viterbi over the whole text, without pre-tokenization or a trie."""
    normalized = f" {text}".replace(" ", "▁") if text else ""
    unknown_score = min(pieces.values()) - token_counts.UNKNOWN_PENALTY
    best = [(0.0, 0)]
    for end in range(1, len(normalized) + 1):
        candidates = [
            (best[start][0] + pieces[normalized[start:end]], best[start][1] + 1)
            for start in range(max(end - 20, 0), end)
            if normalized[start:end] in pieces
        ]
        if normalized[end - 1] not in pieces:
            candidates.append(
                (
                    best[-1][0] + unknown_score,
                    best[-1][1] + len(normalized[end - 1].encode()),
                )
            )
        best.append(max(candidates, key=lambda candidate: candidate[0]))
    return best[-1]


@pytest.fixture(scope="module")
def pieces():
    return token_counts.read_pieces(get_tokenizer_path(SENTENCEPIECE_MODEL_FILE))


small_pieces = st.dictionaries(
    st.from_regex("▁{1,2}[ab]{0,3}|[ab]{1,3}", fullmatch=True),
    st.sampled_from([-1.0, -2.0, -3.0]),
    min_size=1,
)


@pytest.mark.parametrize("deep", [2, 100])
@given(st.lists(st.text("aab é▁", max_size=25), min_size=1, max_size=6), small_pieces)
def test_ties_and_unknown_characters_match_reference_viterbi(deep, texts, pieces):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(token_counts, "_DEEP", deep)
        actual = token_counts._count_batch_tokens(
            to_string_array(texts), token_counts._Vocabulary.of(pieces)
        ).to_pylist()
    expected = [reference_segment(text, pieces) for text in texts]
    assert [(row["log_probability"], row["n_tokens"]) for row in actual] == expected


def test_edge_case_texts_match_reference_viterbi(spark, pieces):
    actual = collect_sorted(
        token_counts.count_tokens(make_documents(spark, EDGE_CASE_TEXTS), pieces)
    )
    assert [row.n_pretokens for row in actual[:2]] == [0, 0]
    for text, row in zip(EDGE_CASE_TEXTS, actual):
        assert (row.log_probability, row.n_tokens) == pytest.approx(
            reference_segment(text, pieces)
        )


def test_counts_match_unigram_tokenizer(spark, pieces):
    texts = [
        f"{prose(seed, 60, language)}\n  ok"
        for seed in range(20)
        for language in SYLLABLES
    ]
    min_score = min(pieces.values())
    byte_pieces = [(f"<0x{value:02X}>", min_score) for value in range(256)]
    model = Unigram([("<unk>", min_score), *byte_pieces, *pieces.items()], 0, True)
    actual = collect_sorted(
        token_counts.count_tokens(make_documents(spark, texts), pieces)
    )
    expected = [len(model.tokenize(f" {text}".replace(" ", "▁"))) for text in texts]
    assert [row.n_tokens for row in actual] == expected


def test_converts_merge_ranks_to_log_probabilities(pieces):
    assert sum(map(math.exp, pieces.values())) == pytest.approx(1)
    assert pieces["▁the"] > pieces["▁theory"]


def test_rejects_piece_spanning_two_words(spark):
    with pytest.raises(ValueError, match="spans two words"):
        token_counts.count_tokens(make_documents(spark, ["a b"]), {"a▁b": -1.0})
