"""Flat NumPy representations of a batch of texts: characters, words and their hashes."""

import sys
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

SYMBOL, BLANK, DIGIT, MARK, LETTER, CAPITAL = range(6)
SPACE = ord(" ")

# Constants from the SplitMix64 generator. All are odd.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def to_arrow(self) -> pa.ListArray:
        """Return the rows as an Arrow list array."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_utf8_bytes(texts: pa.Array, before: str = "", after: str = "") -> RaggedArray:
    """Return the UTF-8 bytes of each text, with prefix ``before`` and suffix ``after``."""
    texts = pc.binary_join_element_wise(before, texts.cast(pa.string()), after, "")
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    return RaggedArray(
        np.frombuffer(texts.buffers()[2], np.uint8, offsets[-1]), offsets
    )


def dictionary_encode_chunks(
    data: RaggedArray, is_start: np.ndarray
) -> tuple[pa.Array, RaggedArray]:
    """Split UTF-8 texts before each byte flagged in ``is_start`` and dictionary-encode the chunks.

    Returns the distinct chunks and each text's sequence of dictionary indices.
    """
    is_start = np.append(is_start, True)
    is_start[data.offsets] = True
    offsets = np.flatnonzero(is_start).astype(np.int32)
    buffers = pa.py_buffer(offsets), pa.py_buffer(data.values)
    chunks = pa.StringArray.from_buffers(len(offsets) - 1, *buffers).dictionary_encode()
    return chunks.dictionary, RaggedArray(
        chunks.indices.to_numpy(), np.searchsorted(offsets, data.offsets)
    )


def to_code_points(texts: pa.Array, before: str = "", after: str = "") -> RaggedArray:
    """Return the code points of each text, with prefix ``before`` and suffix ``after``."""
    joined = str(to_utf8_bytes(texts, before, after).values.data, "utf-8")
    lengths = pc.utf8_length(texts).to_numpy() + len(before) + len(after)
    return RaggedArray(
        np.frombuffer(joined.encode("utf-32-le"), np.uint32),
        lengths_to_offsets(lengths),
    )


def _get_all_unicode_chars() -> str:
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return code_points.tobytes().decode("utf-32-le", "replace")


@cache
def character_kinds() -> np.ndarray:
    """Return the character class of every code point. Values ``>= LETTER`` are letters."""
    characters = _get_all_unicode_chars()
    kinds = np.full(len(characters), SYMBOL, np.uint8)
    patterns = {
        BLANK: r"\s",
        DIGIT: r"\p{N}",
        MARK: r"\p{M}",
        LETTER: r"\p{L}",
        CAPITAL: r"\p{Lu}",
    }
    for kind, pattern in patterns.items():
        for match in regex.finditer(f"{pattern}+", characters):
            kinds[match.start() : match.end()] = kind
    return kinds


@cache
def lower_case(*ignored_kinds: int) -> np.ndarray:
    """Return a lowercase lookup table that maps whitespace and ``ignored_kinds`` to a space."""
    lowercased = to_code_points(
        pc.utf8_lower(pa.array([_get_all_unicode_chars()]))
    ).values
    return np.where(
        np.isin(character_kinds(), [BLANK, *ignored_kinds]), SPACE, lowercased
    )


def plain_words(texts: pa.Array, *ignored_kinds: int) -> tuple[RaggedArray, np.ndarray]:
    """Normalize each text to lowercase words, separated and surrounded by single spaces.

    Also returns the position of each retained character in the concatenated input, where every
    text is padded with a space on both sides.
    """
    characters = to_code_points(texts, " ", " ")
    code_points = lower_case(*ignored_kinds).take(characters.values)
    keep_mask = code_points != SPACE
    keep_mask[1:] = keep_mask[1:] | keep_mask[:-1]
    keep_mask[characters.offsets[:-1]] = True
    positions = np.flatnonzero(keep_mask)
    return (
        RaggedArray(
            code_points.take(positions), np.searchsorted(positions, characters.offsets)
        ),
        positions,
    )


@dataclass(frozen=True)
class Words:
    """Whitespace-delimited words, as case-insensitive hashes and spans in ``characters``."""

    hashes: RaggedArray
    characters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on whitespace."""
        characters = to_code_points(texts, " ", " ")
        code_points = lower_case().take(characters.values)
        is_space = code_points == SPACE
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        hashes = mix64(
            hash_spans(code_points, starts, ends) + (ends - starts).view(np.uint64)
        )
        offsets = np.searchsorted(starts, characters.offsets)
        return cls(RaggedArray(hashes, offsets), characters.values, starts, ends)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _SPLITMIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _SPLITMIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


@lru_cache(maxsize=2)
def _build_power_tables(bits: int) -> tuple[np.ndarray, np.ndarray]:
    powers = np.cumprod(np.full(1 << bits, GOLDEN_RATIO_64))
    inverse_powers = np.cumprod(
        np.full(1 << bits, pow(int(GOLDEN_RATIO_64), -1, 1 << 64), np.uint64)
    )
    return powers, inverse_powers * GOLDEN_RATIO_64


def hash_spans(
    values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Return each span's polynomial hash: the sum of ``value[i] * GOLDEN_RATIO_64 ** (i + 1)``.

    All spans share one prefix sum, so each hash takes constant time regardless of span length.
    """
    powers, inverse_powers = _build_power_tables(max(len(values).bit_length(), 19))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=prefix_sums[1:])
    return (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]


def compute_rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of each sliding window of ``width`` consecutive values."""
    n_windows = max(len(values) - width + 1, 0)
    return hash_spans(values, slice(n_windows), slice(width, width + n_windows))
