"""Count tokens under a unigram vocabulary without materializing the tokens.

Text is split into pre-tokens before each run of spaces, a boundary that no piece can span. The
distinct pre-tokens in a few megabytes of text are inserted into a trie, level by level. Each node
represents a prefix and stores the score and token count of its best (Viterbi) segmentation, so a
prefix shared by thousands of words is computed once. A document's count is the sum over the
terminal nodes of its pre-tokens.

Each task builds its own tries, so there is no shuffle and frequent words cannot cause skew.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from footfall.llm.arrays import (
    SPACE,
    RaggedArray,
    to_code_points,
    dictionary_encode_chunks,
    to_utf8_bytes,
)
from footfall.llm.batches import apply_text_udf, to_struct_array

SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0

_DEAD, _ROOT = 0, 1
_CHARACTER_BITS = 21
_UTF8_LIMITS = (0, 0x80, 0x800, 0x10000)
_SLICE_BYTES = 8 << 20
# Past this depth, with this few branches left, per-branch traversal is faster than per-level.
_DEEP, _FEW_BRANCHES = 256, 16


def read_pieces(model_file: str) -> dict[str, float]:
    """Read the non-special pieces of a SentencePiece model with their log probabilities.

    A unigram model stores log probabilities as its scores. A BPE model only stores merge order,
    so probabilities are estimated from each piece's rank using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(check(piece_id) for check in special_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    weights = 1 / np.arange(1, len(scores) + 1)
    ranked = sorted(scores, key=scores.get, reverse=True)
    return dict(zip(ranked, np.log(weights / weights.sum()).tolist()))


@dataclass(frozen=True)
class _Vocabulary:
    """An automaton whose states are piece prefixes. Only complete pieces have a finite score."""

    edges: np.ndarray
    targets: np.ndarray
    scores: np.ndarray
    unknown_score: float

    @classmethod
    def of(cls, pieces: Mapping[str, float]) -> "_Vocabulary":
        pieces = {
            piece.replace(SPACE_MARK, " "): score for piece, score in pieces.items()
        }
        if not pieces or any(" " in piece.lstrip(" ") for piece in pieces):
            raise ValueError(
                "the vocabulary must have pieces, and none that spans two words"
            )
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes, _ROOT)}
        edges = [
            states[prefix[:-1]] << _CHARACTER_BITS | ord(prefix[-1])
            for prefix in prefixes[1:]
        ]
        scores = np.array(
            [-np.inf, *(pieces.get(prefix, -np.inf) for prefix in prefixes)]
        )
        unknown_score = min(pieces.values()) - UNKNOWN_PENALTY
        return cls(np.sort(edges), np.argsort(edges) + _ROOT + 1, scores, unknown_score)

    def step(self, states: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        """Advance each row of states by that row's code point."""
        rows, columns = np.nonzero(states)
        edge_keys = states[rows, columns] << _CHARACTER_BITS | code_points[rows]
        indices = np.searchsorted(self.edges, edge_keys).clip(max=len(self.edges) - 1)
        next_states = np.zeros_like(states)
        next_states[rows, columns] = np.where(
            self.edges[indices] == edge_keys, self.targets[indices], _DEAD
        )
        return next_states

    @cached_property
    def _lookup(self) -> tuple[dict[int, int], list[float]]:
        return (
            dict(zip(self.edges.tolist(), self.targets.tolist())),
            self.scores.tolist(),
        )

    def follow(self, active: list[tuple], code_points: np.ndarray) -> tuple[float, int]:
        """Advance ``(state, score, count)`` tuples along one branch; return the final score and count."""
        transitions, piece_scores = self._lookup
        for code_point, byte_count in zip(
            code_points.tolist(), _count_byte_fallback_tokens(code_points).tolist()
        ):
            _, score, count = active[0]
            byte_fallback = score + self.unknown_score, count + byte_count
            active = [
                (target, score, count)
                for state, score, count in active
                if (target := transitions.get(state << _CHARACTER_BITS | code_point))
            ]
            candidates = [
                (score + piece_scores[state], count + 1)
                for state, score, count in reversed(active)
            ]
            if (
                piece_scores[
                    transitions.get(_ROOT << _CHARACTER_BITS | code_point, _DEAD)
                ]
                == -math.inf
            ):
                candidates.append(byte_fallback)
            active.insert(0, (_ROOT, *max(candidates, key=itemgetter(0))))
        return active[0][1:]


def _count_byte_fallback_tokens(code_points: np.ndarray) -> np.ndarray:
    """Return the number of tokens each code point needs under UTF-8 byte fallback."""
    escaped = np.where(code_points == SPACE, ord(SPACE_MARK), code_points)
    return np.searchsorted(_UTF8_LIMITS, escaped, "right")


def _segment_words(
    words: RaggedArray, vocabulary: _Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count and score of the best segmentation of each distinct, non-empty word.

    ``scores``, ``counts`` and ``states`` have one row per trie node at the current level. Column
    ``j`` describes the ancestor ``j`` levels up: its best score, its token count, and the automaton
    state after consuming the characters since that ancestor.
    """
    terminal_counts = np.zeros(len(words), np.int64)
    terminal_scores = np.zeros(len(words))
    scores = np.zeros((1, 1))
    counts = np.zeros((1, 1), np.int64)
    states = np.full((1, 1), _ROOT)
    pending = np.arange(len(words))
    positions = words.offsets[:-1]
    nodes, depth = np.zeros(len(words), np.int64), 0
    while len(pending) > (_FEW_BRANCHES if depth >= _DEEP else 0):
        edges, nodes = np.unique_inverse(
            nodes << _CHARACTER_BITS | words.values[positions]
        )
        parents, code_points = np.divmod(edges, 1 << _CHARACTER_BITS)
        scores, counts = scores[parents], counts[parents]
        states = vocabulary.step(states[parents], code_points)

        piece_scores = vocabulary.scores[states]
        is_unknown = np.isinf(piece_scores[:, 0])
        piece_scores[is_unknown, 0] = vocabulary.unknown_score
        candidates = scores + piece_scores
        best = np.arange(len(edges)), candidates.shape[1] - 1 - candidates[
            :, ::-1
        ].argmax(axis=1)
        added_tokens = np.where(
            is_unknown & (best[1] == 0), _count_byte_fallback_tokens(code_points), 1
        )

        lookback = len(np.trim_zeros(states.any(axis=0), "b"))
        scores = np.column_stack([candidates[best], scores[:, :lookback]])
        counts = np.column_stack([counts[best] + added_tokens, counts[:, :lookback]])
        states = np.column_stack([np.full(len(edges), _ROOT), states[:, :lookback]])

        positions, depth = positions + 1, depth + 1
        ended = positions == words.offsets[pending + 1]
        terminal_counts[pending[ended]] = counts[nodes[ended], 0]
        terminal_scores[pending[ended]] = scores[nodes[ended], 0]
        pending = pending[~ended]
        positions = positions[~ended]
        nodes = nodes[~ended]
    for word_index, node in zip(pending, nodes):
        active = list(
            zip(states[node].tolist(), scores[node].tolist(), counts[node].tolist())
        )
        terminal_scores[word_index], terminal_counts[word_index] = vocabulary.follow(
            active, words[word_index][depth:]
        )
    return terminal_counts, terminal_scores


def _count_batch_tokens(texts: pa.Array, vocabulary: _Vocabulary) -> pa.StructArray:
    data = to_utf8_bytes(pc.replace_substring(texts, SPACE_MARK, " "), before=" ")
    is_pretoken_start = data.values == SPACE
    is_pretoken_start[1:] &= data.values[:-1] != SPACE
    distinct_pretokens, pretoken_ids = dictionary_encode_chunks(data, is_pretoken_start)
    counts, scores = (
        np.add.reduceat(
            terminal_values.take(pretoken_ids.values), pretoken_ids.offsets[:-1]
        )
        for terminal_values in _segment_words(
            to_code_points(distinct_pretokens), vocabulary
        )
    )
    has_text = data.lengths > 1
    return to_struct_array(
        n_pretokens=np.where(has_text, pretoken_ids.lengths, 0),
        n_tokens=np.where(has_text, counts, 0),
        log_probability=np.where(has_text, scores, 0),
    )


def count_tokens(docs: DataFrame, pieces: Mapping[str, float]) -> DataFrame:
    """Return ``doc_id, n_pretokens, n_tokens, log_probability`` for every row.

    ``pieces`` maps pieces to log probabilities, as returned by :func:`read_pieces`. Tokens are
    counted in the most likely segmentation of the text with a space prepended. Ties go to the
    segmentation with the longer last piece. An out-of-vocabulary character counts as one token per
    UTF-8 byte. Null or empty text has no tokens. Other columns are ignored.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(_Vocabulary.of(pieces))
    counts = apply_text_udf(
        lambda texts: _count_batch_tokens(texts, vocabulary.value),
        "n_pretokens bigint, n_tokens bigint, log_probability double",
        "text",
        slice_bytes=_SLICE_BYTES,
    )
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")
