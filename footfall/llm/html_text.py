"""Extract the main text of web pages by classifying HTML blocks with a decision tree.

The features are the word counts and link densities of a block and its two neighbours
(Kohlschütter, Fankhauser and Nejdl, 2010), plus signals from the surrounding markup. The tree is
trained on a small table of labelled pages. Extraction runs in a single pass without a shuffle.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache
from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import as_text, apply_text_udf
from footfall.llm.html_blocks import FEATURES, PageParser
from footfall.llm.html_examples import generate_labelled_pages

_MAX_DEPTH = 10
_MIN_LEAF_BLOCKS = 4


@dataclass(frozen=True)
class Split:
    """An internal decision tree node. Leaves are plain booleans, where True means main text."""

    feature: str
    limit: float
    up_to: "Split | bool"
    above: "Split | bool"


def _grow_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int
) -> Split | bool:
    """Build a decision tree recursively, choosing the splits that minimise Gini impurity."""
    majority_label = bool(2 * labels.sum() >= len(labels))
    if max_depth == 0 or (labels == majority_label).all():
        return majority_label
    order = np.argsort(features, axis=0, kind="stable")
    values = np.take_along_axis(features, order, axis=0)
    n_left = np.arange(1, len(labels))[:, None]
    n_pos_left = np.cumsum(labels[order], axis=0)[:-1]
    n_right = len(labels) - n_left
    n_pos_right = labels.sum() - n_pos_left
    impurity = n_pos_left * (1 - n_pos_left / n_left) + n_pos_right * (
        1 - n_pos_right / n_right
    )
    impurity[
        (values[1:] == values[:-1]) | (np.minimum(n_left, n_right) < _MIN_LEAF_BLOCKS)
    ] = np.inf
    row, column = np.unravel_index(impurity.argmin(), impurity.shape)
    if np.isinf(impurity[row, column]):
        return majority_label
    threshold = float(values[row : row + 2, column].mean())
    is_left = features[:, column] <= threshold
    children = [
        _grow_tree(features[mask], labels[mask], max_depth - 1)
        for mask in (is_left, ~is_left)
    ]
    return (
        children[0]
        if children[0] == children[1]
        else Split(FEATURES[column], threshold, *children)
    )


def _classify(tree: Split | bool, features: np.ndarray) -> np.ndarray:
    if isinstance(tree, bool):
        return np.full(len(features), tree)
    is_left = features[:, FEATURES.index(tree.feature)] <= tree.limit
    return np.where(
        is_left, _classify(tree.up_to, features), _classify(tree.above, features)
    )


def _read(pages: Iterable[str]) -> tuple[list[list[str]], np.ndarray]:
    """Parse HTML into per-page block texts and a feature matrix with one row per block."""
    block_texts, features = [], []
    for page in map(PageParser, pages):
        block_texts.append([block.text for block in page.blocks])
        features += page.features()
    return block_texts, np.array(features, float).reshape(-1, len(FEATURES))


def _fit_tree(examples: list[tuple[str, str]]) -> Split | bool:
    block_texts, features = _read(html for html, _ in examples)
    main_lines = (set(main_text.split("\n")) for _, main_text in examples)
    labels = [
        text in lines
        for blocks, lines in zip(block_texts, main_lines)
        for text in blocks
    ]
    return _grow_tree(features, np.array(labels, bool), _MAX_DEPTH)


@cache
def default_tree() -> Split | bool:
    """Return the decision tree trained on the library's built-in labelled pages."""
    return _fit_tree(generate_labelled_pages())


def fit_block_tree(labelled_pages: DataFrame, max_pages: int = 500) -> Split | bool:
    """Train a decision tree on at most ``max_pages`` rows of ``html`` and its main ``text``.

    A block is labelled as main text if it equals a line of ``text``. If the training data has no
    blocks, the tree classifies every block as main text.
    """
    pages = labelled_pages.select(
        as_text("html").alias("html"), as_text("text").alias("text")
    )
    return _fit_tree(
        pages.orderBy(F.xxhash64("html", "text")).limit(max_pages).collect()
    )


def extract_text_batch(pages: pa.Array, tree: Split | bool) -> pa.Array:
    """Return the blocks classified as main text for each page, joined by newlines."""
    block_texts, features = _read(pages.to_pylist())
    predictions = iter(_classify(tree, features).tolist())
    main_blocks = (
        compress(blocks, islice(predictions, len(blocks))) for blocks in block_texts
    )
    return pa.array(map("\n".join, main_blocks), pa.string())


def extract_main_text(pages: DataFrame, tree: Split | bool | None = None) -> DataFrame:
    """Return ``page_id, url, text`` for every row of ``page_id, url, html``.

    ``text`` is the page's main content, one block per line in page order. Character references are
    decoded and whitespace within a block is collapsed to a single space. Null pages, empty pages
    and pages without main text produce an empty string. Long or malformed pages are parsed in full.
    Duplicate rows and blocks are preserved, and other columns are ignored.
    """
    tree = default_tree() if tree is None else tree
    text = apply_text_udf(lambda html: extract_text_batch(html, tree), "string", "html")
    return pages.select("page_id", "url", text.alias("text"))
