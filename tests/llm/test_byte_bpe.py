import sys
from hashlib import sha256

import pytest
import regex
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from footfall.llm import byte_bpe, queries
from footfall.llm.corpus import get_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents,
    collect_sorted,
    prose,
    to_string_array,
    table,
)

SINGLE_BYTES = {bytes([value]): value for value in range(256)}


def tiktoken_encoder(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def encoders(request):
    vocabulary = byte_bpe.Vocabulary.read(get_tokenizer_path(request.param))
    return byte_bpe.Encoder(vocabulary), tiktoken_encoder(vocabulary)


@given(st.lists(st.text() | st.text("the  's\n\t\x1c\x85  =-01é…"), max_size=8))
def test_encoding_matches_tiktoken(encoders, texts):
    encoder, reference_encode = encoders
    assert encoder.encode(to_string_array(texts)).to_pylist() == [
        *map(reference_encode, texts)
    ]


def test_whitespace_splitting_matches_tiktoken(encoders):
    encoder, reference_encode = encoders
    separators = regex.findall(
        r"[\s\x00-\x1f]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    texts = [f"a {sep} b{sep} {sep}c  {sep}{sep}d {sep}" for sep in separators]
    assert encoder.encode(to_string_array(texts)).to_pylist() == [
        *map(reference_encode, texts)
    ]


@given(
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True),
    st.text("ab ", max_size=30),
)
def test_backtracking_matches_tiktoken_for_custom_ranks_and_pattern(tokens, text):
    ranks = SINGLE_BYTES | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    vocabulary = byte_bpe.Vocabulary(ranks, pattern=".{1,12}")
    actual = byte_bpe.Encoder(vocabulary).encode(to_string_array([text]))
    assert actual.to_pylist() == [tiktoken_encoder(vocabulary)(text)]


@pytest.mark.parametrize("chunk_memo_bytes", [0, 200_000])
def test_full_caches_do_not_affect_encoding(vocabulary, monkeypatch, chunk_memo_bytes):
    monkeypatch.setattr(byte_bpe, "_MEMO_ENTRIES", 10)
    monkeypatch.setattr(byte_bpe, "_CHUNK_MEMO_BYTES", chunk_memo_bytes)
    encoder = byte_bpe.Encoder(vocabulary)
    reference_encode = tiktoken_encoder(vocabulary)
    for text in (prose(seed % 9, 500) for seed in range(20)):
        assert encoder.encode(to_string_array([text])).to_pylist() == [
            reference_encode(text)
        ]


def test_encoded_documents_match_tiktoken_and_round_trip(spark, vocabulary):
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>", "=" * 5000, "ab" * 10_000]
    texts += [prose(seed, 50, lang) for seed in range(20) for lang in SYLLABLES]
    encoded_df = byte_bpe.encode_documents(make_documents(spark, texts), vocabulary)
    actual = collect_sorted(
        encoded_df.withColumn("decoded", byte_bpe.decode("token_ids", vocabulary))
    )
    reference_encode = tiktoken_encoder(vocabulary)
    for text, row in zip(texts, actual, strict=True):
        assert row.token_ids == reference_encode(text or "")
        assert (row.n_tokens, row.decoded) == (
            len(row.token_ids),
            (text or "").encode(),
        )


def test_round_trip_query_hashes_token_ids_and_decoded_text(
    spark, vocabulary, tmp_path
):
    make_documents(spark, EDGE_CASE_TEXTS).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = collect_sorted(queries.compute_byte_bpe_round_trips(spark, str(tmp_path)))
    reference_encode = tiktoken_encoder(vocabulary)
    for text, row in zip((text or "" for text in EDGE_CASE_TEXTS), actual, strict=True):
        hash_inputs = " ".join(map(str, reference_encode(text))), text
        assert row[2:] == tuple(
            sha256(value.encode()).hexdigest() for value in hash_inputs
        )


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    ids_df = table(
        spark, "ids array<int>", zip([None, [], [0, None], [0, 99_999], [-1], [0]])
    )
    actual = [
        row[0] for row in ids_df.select(byte_bpe.decode("ids", vocabulary)).collect()
    ]
    assert actual == [None, b"", None, None, None, b"!"]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="every byte"):
        byte_bpe.Vocabulary({b"a": 0})
