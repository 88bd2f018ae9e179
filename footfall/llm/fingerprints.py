"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Case and whitespace are ignored. A rolling hash is computed over every ``gram`` consecutive
characters, and the minimum of each sliding window of ``window`` hashes is kept with its position.
Two texts that share ``gram + window - 1`` consecutive characters are guaranteed to share a hash,
whose positions locate the match. Matches shorter than ``gram`` characters are never detected.

Each fingerprint depends only on its own text, so no shuffle is needed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm import arrays
from footfall.llm.batches import apply_text_udf, to_struct_array

GRAM_SIZE = 12
WINDOW_SIZE = 21

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def _compute_rolling_min(keys: np.ndarray, window: int) -> np.ndarray:
    """Return the minimum of every ``window`` consecutive keys, doubling the span in each pass."""
    span = 1
    while span < window:
        step = min(span, window - span)
        keys = np.minimum(keys[:-step], keys[step:])
        span += step
    return keys


def winnow(texts: pa.Array, gram: int, window: int) -> pa.StructArray:
    """Return the selected ``hashes`` of each text and their ``positions``."""
    characters = arrays.to_code_points(texts)
    codes = arrays.lower_case().take(characters.values)
    non_space_idx = np.flatnonzero(codes != arrays.SPACE)
    codes = codes.take(non_space_idx)
    offsets = np.searchsorted(non_space_idx, characters.offsets)
    starts, lengths = offsets[:-1], np.diff(offsets)

    hashes = arrays.compute_rolling_hashes(np.pad(codes, (0, gram + window)), gram)
    is_short = (lengths > 0) & (lengths < gram)
    if is_short.any():
        hashes[starts[is_short]] = arrays.hash_spans(
            codes, starts[is_short], offsets[1:][is_short]
        )
    hashes = arrays.mix64(hashes)

    # Each key packs the hash's upper 32 bits with its inverted position, so ties for the minimum
    # hash resolve to the rightmost occurrence.
    keys = (hashes | _LOW_32_BITS_MASK) - np.arange(len(hashes), dtype=np.uint64)
    minima = _compute_rolling_min(keys, window)
    gram_counts = np.maximum(lengths - gram + 1, lengths > 0)
    for row in np.flatnonzero((gram_counts > 0) & (gram_counts < window)):
        minima[starts[row]] = keys[starts[row] : starts[row] + gram_counts[row]].min()
    window_counts = np.maximum(gram_counts - window + 1, gram_counts > 0)
    is_new = np.ones(len(codes), bool)
    is_new[1:] = minima[1 : len(codes)] != minima[: max(len(codes) - 1, 0)]
    is_new[starts[lengths > 0]] = True
    is_new[arrays.concat_ranges(starts + window_counts, lengths - window_counts)] = (
        False
    )

    indices = (~minima.take(np.flatnonzero(is_new)) & _LOW_32_BITS_MASK).astype(
        np.int64
    )
    selected = arrays.RaggedArray(
        hashes.take(indices).view(np.int64), np.searchsorted(indices, offsets)
    )
    positions = non_space_idx.take(indices) - np.repeat(
        characters.offsets[:-1], selected.lengths
    )
    return to_struct_array(
        hashes=selected.to_arrow(),
        positions=arrays.RaggedArray(
            positions.astype(np.int32), selected.offsets
        ).to_arrow(),
    )


def fingerprint(
    text: Column | str, gram: int = GRAM_SIZE, window: int = WINDOW_SIZE
) -> Column:
    """Return a text's fingerprint: its selected ``hashes`` and their ``positions``, in text order.

    Positions are zero-based code point offsets in the original text. Hashes are ranked by their
    upper 32 bits, and ties within a window resolve to the rightmost. A text shorter than a window
    keeps its minimum hash, a text shorter than a gram is hashed whole, and a null, empty or blank
    text has no hashes.
    """
    if gram < 1 or window < 1:
        raise ValueError("gram and window must be at least 1")
    return apply_text_udf(
        lambda texts: winnow(texts, gram, window),
        "hashes array<bigint>, positions array<int>",
        text,
    )


def fingerprint_documents(
    docs: DataFrame, gram: int = GRAM_SIZE, window: int = WINDOW_SIZE
) -> DataFrame:
    """Return ``doc_id, hashes, positions`` for every row, as defined by :func:`fingerprint`."""
    fingerprints = docs.select(
        "doc_id", fingerprint("text", gram, window).alias("fingerprint")
    )
    return fingerprints.select("doc_id", "fingerprint.*")


def jaccard_similarity(first: Column, second: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(first["hashes"], second["hashes"]))
    union_size = F.size(F.array_union(first["hashes"], second["hashes"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def shared_positions(first: Column, second: Column) -> Column:
    """Return the earliest position of each shared hash in both fingerprints."""

    def get_position(fp: Column, hash_value: Column) -> Column:
        return F.get(fp["positions"], F.array_position(fp["hashes"], hash_value) - 1)

    return F.transform(
        F.array_intersect(first["hashes"], second["hashes"]),
        lambda value: F.struct(
            get_position(first, value).alias("first"),
            get_position(second, value).alias("second"),
        ),
    )
