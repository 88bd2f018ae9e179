"""Detect benchmark passages in documents using approximate string matching.

Case, punctuation and whitespace are ignored. A passage is any fixed-length substring of an item. By
the q-gram lemma, a text containing a passage of ``m`` characters within ``k`` edits shares at least
``m + 1 - q * (k + 1)`` of its q-grams, all within ``k + 1`` adjacent diagonals. Shared q-grams are
therefore counted along overlapping diagonal bands, and only regions that reach this threshold are
aligned. The filter has no false negatives (Rasmussen, Stoye and Myers, 2006).

The benchmark is split by total length into bounded shards, which are broadcast. Each shard requires
one scan of the documents, and the search does not shuffle document text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm import arrays
from footfall.llm.batches import apply_text_udf, to_struct_array
from footfall.llm.selection import exclude_ids
from footfall.storage import materialize, temporary_folder

CHARS_PER_SHARD = 1_000_000

_SLOTS_PER_GRAM = 16
_HITS_AT_ONCE = 1 << 19
_ALIGNMENTS_AT_ONCE = 1 << 12
_NO_MATCH = np.iinfo(np.int64).max


@dataclass(frozen=True)
class LeakRule:
    """Matching thresholds for benchmark leak detection.

    Every substring of an item with length ``passage_chars`` is a passage. A shorter item is a
    single passage. Items below ``min_chars`` are too short to indicate a leak and are skipped. A
    passage has leaked if a text contains it with edits to at most ``error_rate`` of its characters
    and fewer than one edit per ``gram`` characters. The default fits a typical 13-word quote.
    """

    passage_chars: int = 60
    min_chars: int = 20
    error_rate: float = 0.08
    gram: int = 10

    def __post_init__(self) -> None:
        if not 2 <= self.gram <= self.min_chars <= self.passage_chars:
            raise ValueError(
                "gram, min_chars and passage_chars must rise in this order, from 2"
            )
        if not 0 <= self.error_rate < 1:
            raise ValueError("error_rate must be at least 0 and below 1")

    @property
    def section_chars(self) -> int:
        """The section length used to split long items for indexing."""
        return 8 * self.passage_chars

    def budgets(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for each passage length."""
        edits_by_rate = (lengths * self.error_rate + 1e-9).astype(np.int64)
        return np.minimum(edits_by_rate, lengths // self.gram - 1)

    def sections(self, items: pa.Array) -> pa.Array:
        """Normalize items and split them into sections. Each passage is in exactly one section."""
        words, _ = arrays.plain_words(items, arrays.SYMBOL)
        texts = (
            words[row][1:-1].tobytes().decode("utf-32-le") for row in range(len(words))
        )
        return pa.array(map(self._cut, texts), pa.list_(pa.string()))

    def _cut(self, text: str) -> list[str]:
        if len(text) < self.min_chars:
            return []
        overlap = self.passage_chars - 1
        starts = range(0, max(len(text) - overlap, 1), self.section_chars - overlap)
        return [text[start : start + self.section_chars] for start in starts]


class _Regions(NamedTuple):
    """Search regions: a diagonal band and a section's passages starting at ``first`` to ``last``.

    A band is identified by its lowest ``diagonal``, the text offset minus the section offset.
    """

    section: np.ndarray
    diagonal: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "_Regions":
        return _Regions(*(field[indexer] for field in self))

    def passages(self) -> tuple["_Regions", np.ndarray]:
        """Return one region per passage, along with the index of its parent region."""
        counts = self.last - self.first + 1
        starts = arrays.concat_ranges(self.first, counts)
        region_ids = np.repeat(np.arange(len(counts)), counts)
        return self.take(region_ids)._replace(first=starts, last=starts), region_ids


class PassageIndex:
    """An inverted q-gram index over sections. Hash collisions can only increase hit counts."""

    def __init__(self, sections: pa.Array, rule: LeakRule) -> None:
        self._characters = arrays.to_code_points(sections)
        self._rule = rule
        self._lengths = np.minimum(self._characters.lengths, rule.passage_chars)
        self._last_starts = self._characters.lengths - self._lengths
        self._budgets = rule.budgets(self._lengths)
        self._least_hits = self._lengths + 1 - rule.gram * (self._budgets + 1)
        self._stride = int(self._budgets.max(initial=0)) + 1

        gram_counts = self._characters.lengths - rule.gram + 1
        self._bits = max(int(gram_counts.sum() * _SLOTS_PER_GRAM).bit_length(), 16)
        slots = self._slots(self._characters.values)
        slots = slots[arrays.concat_ranges(self._characters.offsets[:-1], gram_counts)]
        order = np.argsort(slots)
        self._section_of = np.repeat(
            np.arange(len(sections), dtype=np.int32), gram_counts
        )[order]
        self._offset_of = arrays.concat_ranges(0, gram_counts).astype(np.int32)[order]
        used_slots, counts = np.unique_counts(slots)
        self._list_of_slot = np.zeros(1 << self._bits, np.int32)
        self._list_of_slot[used_slots] = np.arange(1, len(used_slots) + 1)
        self._list_ends = arrays.lengths_to_offsets(counts)

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        return (
            arrays.compute_rolling_hashes(codes, self._rule.gram) >> (64 - self._bits)
        ).view(np.int64)

    def search(self, texts: pa.Array) -> pa.ListArray:
        """Return, for each text, every ``section`` with a matching passage.

        ``edits`` and ``end`` describe the closest match. Ties are broken by the earliest passage in
        the section, then by its first occurrence in the text.
        """
        words, positions = arrays.plain_words(texts, arrays.SYMBOL)
        # Search all texts in one buffer, with gaps wide enough that no match nears their midpoints.
        gap = 4 * self._stride
        buffer = np.insert(words.values, np.repeat(words.offsets, gap), 0)
        boundaries = words.offsets + gap * np.arange(len(texts) + 1) + gap // 2
        matches = [
            self._closest(buffer, boundaries, batch)
            for batch in self._promising(buffer)
        ]
        rows, sections, edits, starts, ends = np.hstack(
            [np.zeros((5, 0), np.int64), *matches]
        )

        order = np.lexsort((ends, starts, edits))
        _, first_idx = np.unique(
            (rows * len(self._lengths) + sections)[order], return_index=True
        )
        best_idx = order[first_idx]
        rows = rows[best_idx]
        last_char_idx = (
            np.minimum(ends[best_idx] - gap * (rows + 1), words.offsets[rows + 1] - 1)
            - 1
        )
        leaks = to_struct_array(
            section=sections[best_idx],
            edits=edits[best_idx],
            end=positions[last_char_idx] - positions[words.offsets[rows]],
        )
        return arrays.RaggedArray(
            leaks, np.searchsorted(rows, np.arange(len(texts) + 1))
        ).to_arrow()

    def _promising(self, buffer: np.ndarray) -> Iterator[_Regions]:
        """Yield candidate regions that meet the shared q-gram threshold.

        Repetitive text produces many hits, so the buffer is processed in chunks that overlap by the
        maximum match length.
        """
        list_ids = self._list_of_slot.take(self._slots(buffer))
        positions = np.flatnonzero(list_ids != 0)
        list_ids = list_ids.take(positions)
        list_starts = self._list_ends.take(list_ids - 1)
        counts = self._list_ends.take(list_ids) - list_starts
        overlap = self._rule.passage_chars + self._stride
        hit_offsets = arrays.lengths_to_offsets(counts)
        start = 0
        while start < len(positions):
            stop = np.searchsorted(hit_offsets[:-1], hit_offsets[start] + _HITS_AT_ONCE)
            chunk = slice(
                start, np.searchsorted(positions, positions[stop - 1] + overlap)
            )
            hits = arrays.concat_ranges(list_starts[chunk], counts[chunk])
            yield self._dense_regions(hits, np.repeat(positions[chunk], counts[chunk]))
            start = stop

    def _dense_regions(self, hits: np.ndarray, positions: np.ndarray) -> _Regions:
        """Find regions where a band has enough hits within a single passage length.

        Bands are two strides wide and start at every stride, so each hit counts in two bands. A
        cell encodes a section, band and offset as one integer, with padding to separate bands.
        """
        rule = self._rule
        offsets = self._offset_of.take(hits)
        cells_per_band = rule.section_chars + 2 * rule.passage_chars
        bands_per_section = (positions[-1] + cells_per_band) // self._stride + 1
        bands = self._section_of.take(hits) * bands_per_section
        bands += (positions - offsets + cells_per_band) // self._stride
        cells = bands * cells_per_band + offsets
        cells = _deduplicate_sorted(np.concatenate([cells, cells - cells_per_band]))

        sections = cells // (bands_per_section * cells_per_band)
        last_hit_idx = np.arange(len(cells)) + self._least_hits.take(sections) - 1
        spans = np.append(cells, _NO_MATCH).take(last_hit_idx, mode="clip") - cells
        slack = self._lengths.take(sections) - rule.gram - spans
        dense_idx = np.flatnonzero(slack >= 0)
        bands, offsets = np.divmod(cells[dense_idx], cells_per_band)

        bin_size = math.ceil(rule.passage_chars / 4)
        min_bins = np.maximum(offsets - slack[dense_idx], 0) // bin_size
        counts = (
            np.minimum(offsets, self._last_starts[sections[dense_idx]]) // bin_size
            - min_bins
            + 1
        )
        regions = (
            np.repeat(bands * cells_per_band, counts)
            + arrays.concat_ranges(min_bins, counts) * bin_size
        )
        bands, first_starts = np.divmod(_deduplicate_sorted(regions), cells_per_band)
        sections, bands = np.divmod(bands, bands_per_section)
        last_starts = np.minimum(
            first_starts + bin_size - 1, self._last_starts[sections]
        )
        return _Regions(
            sections, bands * self._stride - cells_per_band, first_starts, last_starts
        )

    def _closest(
        self, buffer: np.ndarray, boundaries: np.ndarray, regions: _Regions
    ) -> np.ndarray:
        """Return the text index, section, edits, start and end of matches, including the closest.

        The edit distance of the substring shared by a region's passages is a lower bound for each
        of them. For each text and section, regions with the lowest bound are verified first, and
        the rest are pruned unless they could do as well. Edits and start are packed into one rank.
        """
        min_edits, _ = self._align(buffer, regions)
        is_feasible = min_edits <= self._budgets[regions.section]
        regions = regions.take(is_feasible)
        lower_bounds = min_edits[is_feasible] * self._rule.section_chars + regions.first
        rows = (
            np.searchsorted(
                boundaries, regions.diagonal + self._stride + regions.last, "right"
            )
            - 1
        )
        unique_pairs, pair_ids = np.unique_inverse(
            rows * len(self._lengths) + regions.section
        )
        min_bounds, best_ranks = np.full((2, len(unique_pairs)), _NO_MATCH)
        np.minimum.at(min_bounds, pair_ids, lower_bounds)

        def verify(mask: np.ndarray) -> np.ndarray:
            passages, region_ids = regions.take(mask).passages()
            edits, ends = self._align(buffer, passages)
            is_match = edits <= self._budgets[passages.section]
            ranks = edits * self._rule.section_chars + passages.first
            np.minimum.at(
                best_ranks, pair_ids[mask][region_ids[is_match]], ranks[is_match]
            )
            alignments = (
                rows[mask][region_ids],
                passages.section,
                edits,
                passages.first,
                ends,
            )
            return np.array(alignments)[:, is_match]

        has_min_bound = lower_bounds == min_bounds[pair_ids]
        matches = verify(has_min_bound)
        return np.hstack(
            [matches, verify(~has_min_bound & (lower_bounds <= best_ranks[pair_ids]))]
        )

    def _align(self, buffer: np.ndarray, regions: _Regions) -> np.ndarray:
        """Return the minimum edit distance and end offset of each region's shared substring."""
        alignments = np.zeros((2, len(regions.section)), np.int64)
        for start in range(0, len(regions.section), _ALIGNMENTS_AT_ONCE):
            batch = slice(start, start + _ALIGNMENTS_AT_ONCE)
            alignments[:, batch] = self._align_bands(buffer, regions.take(batch))
        return alignments

    def _align_bands(
        self, buffer: np.ndarray, regions: _Regions
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute banded edit distances, updating ``costs[diagonal, band]`` once per character."""
        width = 2 * self._stride
        positions = regions.diagonal + regions.last
        lengths = self._lengths[regions.section] - (regions.last - regions.first)
        steps = np.arange(lengths.max() + width)[:, None]
        pattern_starts = self._characters.offsets[regions.section] + regions.last
        patterns = self._characters.values.take(
            steps[:-width] + pattern_starts, mode="clip"
        )
        texts = buffer.take(steps + positions, mode="clip")
        gap_costs = steps[:width].astype(np.int32)
        costs = np.zeros((width, len(lengths)), np.int32)
        final_costs = costs.copy()
        for i, pattern_chars in enumerate(patterns):
            next_costs = costs + (texts[i : i + width] != pattern_chars)
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            costs = np.minimum.accumulate(next_costs - gap_costs) + gap_costs
            np.copyto(final_costs, costs, where=lengths == i + 1)
        return final_costs.min(axis=0), positions + lengths + final_costs.argmin(axis=0)


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def _find_shard_leaks(shard: DataFrame, rule: LeakRule) -> Column:
    """Broadcast an index of one shard and return an expression that finds its leaks in ``text``."""
    table = shard.toArrow()
    index = PassageIndex(table["section"].combine_chunks(), rule)
    broadcast = shard.sparkSession.sparkContext.broadcast(
        (index, table["item_id"].combine_chunks())
    )

    def search(texts: pa.Array) -> pa.ListArray:
        passage_index, item_ids = broadcast.value
        matches = passage_index.search(texts)
        section, edits, end = pc.list_flatten(matches).flatten()
        leaks = to_struct_array(item_id=item_ids.take(section), edits=edits, end=end)
        return pa.ListArray.from_arrays(matches.offsets, leaks)

    item_id_type = shard.schema["item_id"].dataType.simpleString()
    return_type = f"array<struct<item_id: {item_id_type}, edits: bigint, end: bigint>>"
    return apply_text_udf(search, return_type, "text")


def _build_shard_searches(
    benchmark: DataFrame, rule: LeakRule, chars_per_shard: int
) -> list[Column]:
    """Return one leak search expression per shard of the deduplicated benchmark sections."""
    section_col = F.explode(
        apply_text_udf(rule.sections, "array<string>", "text")
    ).alias("section")
    by_section = benchmark.select("item_id", section_col).groupBy("section")
    with temporary_folder(benchmark.sparkSession) as folder:
        sections = materialize(
            by_section.agg(F.min("item_id").alias("item_id")), folder
        )
        total_chars = sections.agg(F.sum(F.length("section"))).first()[0] or 1
        num_shards = math.ceil(total_chars / chars_per_shard)
        shard_id = F.pmod(F.xxhash64("section"), F.lit(num_shards))
        return [
            _find_shard_leaks(sections.where(shard_id == i), rule)
            for i in range(num_shards)
        ]


def _find_passage_leaks(docs: DataFrame, searches: list[Column]) -> DataFrame:
    return reduce(
        DataFrame.union,
        (docs.select("doc_id", F.inline(search)) for search in searches),
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    chars_per_shard: int = CHARS_PER_SHARD,
) -> DataFrame:
    """Return ``doc_id, item_id, edits, end`` for each item with a passage found in a document.

    ``benchmark`` has ``item_id`` and ``text`` columns. A long item yields one row per matching
    section. ``edits`` is the edit distance of the closest match, and ``end`` is its end offset in
    code points of the original text. Ties are broken by the item's earliest passage, then by its
    first occurrence. Duplicate items are reported under their smallest id. Null texts, empty texts
    and empty tables produce no matches.
    """
    return _find_passage_leaks(
        docs, _build_shard_searches(benchmark, rule, chars_per_shard)
    )


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`find_leaks` for every distinct ``doc_id``, including null.

    Returns ``doc_id, contaminated, n_leaks`` and the ``edits``, ``item_id`` and ``end`` of the
    closest match, which are null for a clean document. Ties are broken by the smallest item id.
    """
    match_struct = F.when(F.isnotnull("edits"), F.struct("edits", "item_id", "end"))
    return (
        leaks.unionByName(docs.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(F.count("edits").alias("n_leaks"), F.min(match_struct).alias("closest"))
        .selectExpr("doc_id", "n_leaks > 0 AS contaminated", "n_leaks", "closest.*")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    chars_per_shard: int = CHARS_PER_SHARD,
) -> DataFrame:
    """Return the rows with no :func:`find_leaks` matches, preserving all columns.

    Rows are filtered by text, regardless of id. To limit each task to one shard in memory, all
    shards but the last are searched eagerly and the hashes of matching texts are materialized.
    """
    *earlier_searches, last_search = _build_shard_searches(
        benchmark, rule, chars_per_shard
    )
    if earlier_searches:
        text_hash = F.xxhash64(docs["text"])
        leaks = _find_passage_leaks(
            docs.select(text_hash.alias("doc_id"), "text"), earlier_searches
        )
        docs = exclude_ids(
            docs, materialize(leaks.select("doc_id").distinct()), text_hash
        )
    return docs.where(F.size(last_search) == 0)
