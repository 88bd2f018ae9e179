"""Tests comparing the generic operators with brute force, with and without skew handling."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.functions.time import SlidingWindow
from footfall.operators import graphs, sequences
from footfall.operators.paths import find_frequent_paths
from footfall.operators.ranking import top_n_per_window
from footfall.operators.skew import lookup
from footfall.operators.sliding import distinct_count_intervals, explode_windows
from footfall.operators.timeline import Timeline, running_max, nearest_non_null, total
from tests.rows import events, with_seq, collect_tuples, table

KEY_VALUE_SCHEMA = "key bigint, value bigint"
EDGES_SCHEMA = "source bigint, target bigint"


def skewed_rows(count: int, seconds: int, seed: int = 0) -> list[tuple]:
    """Generate (key, value, timestamp) rows skewed toward one hot key and one timestamp."""
    rng = random.Random(seed)
    return [
        (
            rng.choice([1] * 8 + [None, *range(2, 14)]),
            rng.choice([None, None, *range(5)]),
            rng.choice([seconds // 2, rng.randrange(seconds), rng.randrange(seconds)]),
        )
        for _ in range(count)
    ]


def window_ends(ts: int, window: SlidingWindow) -> list[int]:
    starts = range(ts - ts % window.slide, ts - window.size, -window.slide)
    return [start + window.size for start in starts]


def test_timeline_aggregates_preceding_and_following_rows(spark, any_size):
    rows = skewed_rows(300, 40)
    value = F.col("value")
    timeline = (
        Timeline.of(events(spark, KEY_VALUE_SCHEMA, rows), ["key"])
        .before(previous=nearest_non_null(value), so_far=total(value))
        .after(following=nearest_non_null(value), peak=running_max(value))
    )
    expected = []
    for key in range(1, 14):
        key_rows = sorted((t, seq, v) for seq, k, v, t in with_seq(rows) if k == key)
        for i, (_, seq, _) in enumerate(key_rows):
            before = [v for *_, v in key_rows[:i] if v is not None]
            after = [v for *_, v in key_rows[i + 1 :] if v is not None]
            nearest = (before or [None])[-1], (after or [None])[0]
            expected.append((seq, *nearest, sum(before), max(after, default=None)))
    assert collect_tuples(
        timeline.rows, "seq", "previous", "following", "so_far", "peak"
    ) == sorted(expected)


def test_count_events_in_range_matches_range_join(spark, any_size):
    probe_rows = skewed_rows(80, 60, seed=1)
    event_rows = skewed_rows(150, 60, seed=2)
    counts_df = sequences.count_events_in_range(
        events(spark, KEY_VALUE_SCHEMA, probe_rows),
        events(spark, KEY_VALUE_SCHEMA, event_rows),
        ["key"],
        before=7,
        after=3,
        counts={"every": F.lit(True), "zeros": F.col("value") == 0},
    )
    expected = []
    for seq, key, _, ts in with_seq(probe_rows):
        matches = [
            (t, v)
            for k, v, t in event_rows
            if key and k == key and ts - 7 <= t <= ts + 3
        ]
        latest_ts = max((t for t, _ in matches), default=None)
        expected.append((seq, len(matches), sum(v == 0 for _, v in matches), latest_ts))
    assert (
        collect_tuples(counts_df, "seq", "every", "zeros", "last_event_ts") == expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, as_if_huge, how):
    events_df = events(spark, KEY_VALUE_SCHEMA, skewed_rows(200, 40))
    lookup_df = table(
        spark, "key bigint, name string", [(1, "one"), (3, "three"), (None, "none")]
    )
    assert collect_tuples(
        lookup(events_df, lookup_df, ["key"], how, 3)
    ) == collect_tuples(events_df.join(lookup_df, "key", how))


@pytest.mark.parametrize(
    "size, slide", [(60, 5), (50, 7), (9, 9), (96, 2), (150, 1), (199, 4)]
)
def test_top_n_per_window(spark, size, slide):
    window = SlidingWindow(size, slide)
    rows = skewed_rows(1500, 600) + skewed_rows(60, 9000)
    counts = defaultdict(Counter)
    for key, _, ts in rows:
        for end in window_ends(ts, window) if key else ():
            counts[end][key] += 1
    rankings = {
        end: sorted((-n, key) for key, n in counts[end].items())
        for end in sorted(counts)
    }
    assert collect_tuples(
        top_n_per_window(events(spark, KEY_VALUE_SCHEMA, rows), "key", window, 3)
    ) == [
        (end, rank, key, -negated_count)
        for end, entries in rankings.items()
        for rank, (negated_count, key) in enumerate(entries[:3], 1)
    ]


@pytest.mark.parametrize("size, slide", [(60, 5), (7, 2)])
def test_distinct_counts_per_window(spark, size, slide):
    window = SlidingWindow(size, slide)
    rows = skewed_rows(400, 100) + skewed_rows(200, 9000)
    values_by_group = defaultdict(list)
    for key, value, ts in rows:
        for end in window_ends(ts, window) if key and value is not None else ():
            values_by_group[end, key].append(value)
    intervals_df = distinct_count_intervals(
        events(spark, KEY_VALUE_SCHEMA, rows), ["key"], "value", window
    )
    assert collect_tuples(explode_windows(intervals_df, window)) == sorted(
        (*group, len(values), len(set(values)))
        for group, values in values_by_group.items()
    )


def test_sliding_window_rejects_slide_larger_than_size():
    with pytest.raises(ValueError):
        SlidingWindow(5, 10)


def test_pruning_long_sequences_preserves_frequent_paths(spark):
    rng = random.Random(3)
    weights = [30, 20, 9, 4, 2, 1, 1]
    event_sequences = [
        rng.choices(range(7), weights, k=rng.randrange(30)) for _ in range(25)
    ]
    rows = [
        (key, value, i // 3)
        for key, sequence in enumerate(event_sequences)
        for i, value in enumerate(sequence)
    ]
    support = Counter(
        path
        for sequence in event_sequences
        for length in (2, 3, 4)
        for path in set(combinations(sequence, length))
        if len(set(path)) == length
    )
    paths_df = find_frequent_paths(
        events(spark, KEY_VALUE_SCHEMA, rows), ["key"], "value", 2, 0.0, long_trail=8
    )
    assert collect_tuples(paths_df) == sorted(
        (list(path), n) for path, n in support.items() if n >= 2
    )


def test_connected_components_of_chain_star_and_isolated_node(spark, any_size):
    chain = random.Random(4).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((100, leaf) for leaf in range(101, 140)),
        (200, 200),
    ]
    nodes_by_component = defaultdict(list)
    for node, component in collect_tuples(
        graphs.connected_components(table(spark, EDGES_SCHEMA, edges))
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(40)),
        list(range(100, 140)),
        [200],
    ]


def test_hop_distances_on_long_chain_with_shortcut(spark, any_size):
    edges = [(node, node + 1) for node in range(100)] + [
        (0, 60),
        (100, 0),
        (500, 501),
        (501, 7),
    ]
    edges += [(0, leaf) for leaf in range(200, 220)] + [
        (31, 30),
        (600, 601),
        (601, 600),
    ]
    distances_df = graphs.compute_hop_distances(
        table(spark, "node bigint", [(0,)]), table(spark, EDGES_SCHEMA, edges)
    )
    chain_distances = [(node, node if node < 60 else node - 59) for node in range(101)]
    assert collect_tuples(distances_df) == chain_distances + [
        (leaf, 1) for leaf in range(200, 220)
    ]


def test_page_rank_matches_power_iteration(spark, any_size):
    rng = random.Random(5)
    edge_counts = Counter(
        (rng.choice([0, 0, *range(12)]), rng.randrange(18)) for _ in range(80)
    )
    weights = np.zeros((20, 20))
    for (source, target), count in edge_counts.items():
        weights[source, target] = count
    weights[weights.sum(axis=1) == 0] = 1
    expected = np.full(20, 1 / 20)
    for _ in range(7):
        expected = 0.15 / 20 + 0.85 * expected @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    edges_df = table(
        spark,
        f"{EDGES_SCHEMA}, weight bigint",
        [(*edge, n) for edge, n in edge_counts.items()],
    )
    scores_df = graphs.page_rank(
        spark.range(20).toDF("node"), edges_df, iterations=7, damping=0.85
    )
    assert [score for _, score in collect_tuples(scores_df)] == pytest.approx(
        expected, rel=1e-12
    )
