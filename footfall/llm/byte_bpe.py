"""Linear-time byte-level BPE encoding, and the corresponding decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning that running BPE on the pair's bytes reproduces the same two tokens. The encoder therefore
does not need to replay the merges. An Aho-Corasick automaton finds the longest token at each
position, and the encoder backtracks to shorter tokens when a pair is incompatible. Dead-end
positions are never revisited, which keeps the running time linear.

The automaton operates on strings, so bytes are represented as the Latin-1 characters of the same
value. The vocabulary is broadcast, and neither encoding nor decoding requires a shuffle.
"""

import base64
import sys
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import islice, repeat
from operator import concat

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    SPACE,
    RaggedArray,
    dictionary_encode_chunks,
    lengths_to_offsets,
    to_utf8_bytes,
)
from footfall.llm.batches import (
    apply_text_udf,
    configure_workers,
    iter_slices,
    to_struct_array,
)

# Pre-tokenization regex for the 50k rank files: contractions, words, numbers, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Possible leading bytes of a UTF-8 whitespace character.
_MAY_BE_BLANK = np.isin(np.arange(256), [*range(SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3])
_SLICE_BYTES = 1 << 20
_MEMO_ENTRIES = 170_000
_CHUNK_MEMO_BYTES = 16 << 20
# Overhead added to each cached batch's size, to limit the number of batches in the cache.
_BYTES_PER_BATCH = 1 << 15
_CHUNK_IDS = pa.schema({"chunk": pa.string(), "ids": pa.list_(pa.int32())})
_NO_MERGE = sys.maxsize


@dataclass(frozen=True)
class Vocabulary:
    """BPE token ``ranks``, which also serve as token ids, and the pre-tokenization pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")

    @classmethod
    def read(cls, rank_file: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a vocabulary from a file with one Base64-encoded token and its rank per line."""
        with open(rank_file, "rb") as lines:
            entries = [line.split() for line in lines if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    @cached_property
    def _spellings(self) -> pa.Array:
        id_to_token = {rank: token for token, rank in self.ranks.items()}
        return pa.array(map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary())

    def spell(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes, or to null if it is null or has a null or unknown id."""
        ids = id_lists.flatten()
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._spellings)))
        tokens = RaggedArray(
            self._spellings.take(pc.if_else(in_range, ids, None)),
            lengths_to_offsets(lengths),
        )
        return pc.if_else(
            id_lists.is_valid(), pc.binary_join(tokens.to_arrow(), b""), None
        )


class _BoundedCache(dict):
    """A size-limited cache of a function's results.

    When full, it evicts the newer half of its entries, since frequent keys tend to appear early.
    """

    def __init__(self, compute: Callable) -> None:
        self._compute = compute

    def __missing__(self, key):
        value = self._compute(key)
        if len(self) >= _MEMO_ENTRIES:
            oldest_entries = list(islice(self.items(), _MEMO_ENTRIES // 2))
            self.clear()
            self.update(oldest_entries)
        self[key] = value
        return value


class _ChunkTokenCache:
    """A cache of token ids per text chunk, stored in Arrow to use far less memory than a dict.

    When full, it evicts the newer half of its entries, like :class:`_BoundedCache`.
    """

    def __init__(self, encode: Callable[[str], list[int]]) -> None:
        self._encode = encode
        self._batches: list[pa.RecordBatch] = []

    def ids_of(self, chunks: pa.Array) -> pa.ListArray:
        """Return the token ids for each of the distinct ``chunks``, encoding only cache misses."""
        cached = pa.Table.from_batches(self._batches, _CHUNK_IDS)
        cached = cached.filter(pc.is_in(cached["chunk"], chunks))
        misses = chunks.filter(
            pc.invert(pc.is_in(chunks, cached["chunk"].combine_chunks()))
        )
        ids = pa.array(
            map(self._encode, misses.to_numpy(False)), _CHUNK_IDS.field("ids").type
        )
        new_batch = pa.record_batch([misses, ids], _CHUNK_IDS)
        if len(new_batch):
            self._remember(new_batch)
        combined = pa.concat_batches([*cached.to_batches(), new_batch])
        return combined["ids"].take(pc.index_in(chunks, combined["chunk"]))

    def _remember(self, new_batch: pa.RecordBatch) -> None:
        self._batches.append(new_batch)
        cumulative_bytes = np.cumsum(
            [batch.nbytes + _BYTES_PER_BATCH for batch in self._batches]
        )
        if cumulative_bytes[-1] > _CHUNK_MEMO_BYTES:
            del self._batches[
                np.searchsorted(cumulative_bytes, _CHUNK_MEMO_BYTES // 2) :
            ]


class Encoder:
    """Encodes texts as token ids within a single process."""

    _latest: "Encoder | None" = None

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._split = regex.compile(vocabulary.pattern).findall
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in vocabulary.ranks.items()
        }
        self._automaton = ahocorasick.Automaton()
        # Single bytes always match and need no search. Add one so the automaton is never empty.
        for token in ("\0", *(token for token in self._ranks if len(token) > 1)):
            self._automaton.add_word(token, (len(token) - 1, token))
        self._automaton.make_automaton()
        self._shorter = _BoundedCache(self._longest_proper_prefix)
        self._compatible = _BoundedCache(self._stay_apart)
        self._chunks = _ChunkTokenCache(self._encode_chunk)

    @classmethod
    def shared(cls, vocabulary: Vocabulary) -> "Encoder":
        """Return the process-wide encoder, so that its caches are reused across tasks."""
        if cls._latest is None or cls._latest._vocabulary != vocabulary:
            cls._latest = cls(vocabulary)
        cls._latest._vocabulary = vocabulary
        return cls._latest

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Duplicate chunks are encoded only once."""
        distinct_chunks, chunk_indices = self._cut(texts)
        ids = self._chunks.ids_of(distinct_chunks).take(chunk_indices.values)
        return pa.ListArray.from_arrays(
            ids.offsets.take(chunk_indices.offsets), ids.values
        )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
        """Split texts into chunks at guaranteed match boundaries.

        The default pattern splits before a word's leading space. Other patterns leave texts whole.
        """
        data = to_utf8_bytes(texts)
        is_start = np.zeros(len(data.values), bool)
        if self._vocabulary.pattern == SPLIT_PATTERN:
            is_start[:-1] = (data.values[:-1] == SPACE) & ~_MAY_BE_BLANK[
                data.values[1:]
            ]
            is_start[data.offsets[data.offsets > 0] - 1] = False
        return dictionary_encode_chunks(data, is_start)

    def _encode_chunk(self, chunk: str) -> list[int]:
        tokens = []
        for match in self._split(chunk):
            data = match.encode().decode("latin-1")
            tokens += [data] if data in self._ranks else self._backtrack(data)
        return [*map(self._ranks.__getitem__, tokens)]

    def _backtrack(self, data: str) -> list[str]:
        longest_matches = [*data, ""]
        for last_pos, (offset, token) in self._automaton.iter(data):
            longest_matches[last_pos - offset] = token
        tokens, dead_ends = [], set()
        pos, token = 0, longest_matches[0]
        while pos < len(data):
            end = pos + len(token)
            if not token:
                dead_ends.add(pos)
                token = tokens.pop()
                pos -= len(token)
            elif end in dead_ends or (
                tokens and not self._compatible[tokens[-1], token]
            ):
                token = self._shorter[token]
            else:
                tokens.append(token)
                pos, token = end, longest_matches[end]
        return tokens

    def _longest_proper_prefix(self, token: str) -> str:
        prefixes = (token[:end] for end in range(len(token) - 1, 0, -1))
        return next((prefix for prefix in prefixes if prefix in self._ranks), "")

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Return whether applying BPE merges to the pair's bytes reproduces the same two tokens."""
        parts = list("".join(pair))
        get_rank = self._ranks.get
        while len(parts) > 1:
            ranks = [*map(get_rank, map(concat, parts, parts[1:]), repeat(_NO_MERGE))]
            if (min_rank := min(ranks)) == _NO_MERGE:
                break
            pos = ranks.index(min_rank)
            parts[pos] += parts.pop(pos + 1)
        return tuple(parts) == pair


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode a text column as token ids. Null or empty text produces an empty array.

    Each match of the split pattern is encoded independently, and merges of equal rank are applied
    left to right. Special tokens are not recognized and are encoded as ordinary text.
    """
    broadcast_vocab = SparkSession.active().sparkContext.broadcast(vocabulary)
    return apply_text_udf(
        lambda texts: Encoder.shared(broadcast_vocab.value).encode(texts),
        "array<int>",
        text,
        slice_bytes=_SLICE_BYTES,
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes, or to null if the list is null or has a null or unknown id."""
    spark = SparkSession.active()
    configure_workers(spark)
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        return pa.concat_arrays(
            [
                broadcast_vocab.value.spell(id_lists[rows])
                for rows in iter_slices(lengths)
            ]
        )

    return F.arrow_udf(decode_batch, "binary")(ids)


def encode_and_decode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return a text's ``token_ids`` and their ``decoded`` bytes, computed in a single UDF pass."""
    broadcast_vocab = SparkSession.active().sparkContext.broadcast(vocabulary)

    def round_trip(texts: pa.Array) -> pa.StructArray:
        ids = Encoder.shared(broadcast_vocab.value).encode(texts)
        return to_struct_array(token_ids=ids, decoded=broadcast_vocab.value.spell(ids))

    return_type = "token_ids array<int>, decoded binary"
    return apply_text_udf(round_trip, return_type, text, slice_bytes=_SLICE_BYTES)


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document with :func:`encode` and return ``doc_id, token_ids, n_tokens``."""
    encoded = docs.select("doc_id", encode("text", vocabulary).alias("token_ids"))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))
