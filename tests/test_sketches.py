"""Compare sketch estimates with exact counts, using enough users to exceed sketch capacity."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from footfall.analytics import sketches
from footfall.functions.time import DAY, HOUR, SlidingWindow
from footfall.storage import materialize
from tests.rows import events, collect_tuples

ROWS = 150_000


@pytest.fixture(scope="module")
def views():
    """Random (user, item, event time) tuples with a long-tailed item distribution."""
    rng = np.random.default_rng(0)
    columns = (
        rng.integers(0, 80_000, ROWS),
        rng.zipf(1.1, ROWS),
        rng.integers(0, 3 * DAY, ROWS),
    )
    return list(zip(*(column.tolist() for column in columns)))


@pytest.fixture(scope="module")
def shop(spark, views):
    rows = [(user, item, 1, "pv", ts) for user, item, ts in views]
    ignored_rows = [(1, 1, 1, "PV", 0), (None, None, None, "pv", 0), (1, 1, 1, None, 0)]
    schema = "user_id bigint, item_id bigint, category_id int, behavior string"
    return materialize(events(spark, schema, rows + ignored_rows))


def test_window_visitor_estimates_are_within_tolerance_and_ignore_duplicates(
    shop, views
):
    window = SlidingWindow(DAY, 12 * HOUR)
    users_by_window = defaultdict(list)
    for user, _, ts in views:
        for slide_offset in (1, 2):
            users_by_window[(ts // window.slide + slide_offset) * window.slide].append(
                user
            )
    estimates = collect_tuples(sketches.estimate_window_visitors(shop, window))
    assert estimates == [
        (end, len(users), pytest.approx(len(set(users)), rel=0.04))
        for end, users in sorted(users_by_window.items())
    ]
    doubled_result_df = sketches.estimate_window_visitors(
        shop.union(shop).repartition(5), window
    )
    assert collect_tuples(doubled_result_df) == [
        (end, 2 * count, estimate) for end, count, estimate in estimates
    ]


def test_weekly_reach_counts_a_returning_user_once(shop, views):
    reach_df = sketches.estimate_weekly_reach(
        sketches.build_daily_audience_sketches(shop)
    )
    weekly_users = [
        [user for user, _, ts in views if ts < days * DAY] for days in (1, 2, 3)
    ]
    assert collect_tuples(reach_df, "week_views", "reach_estimate") == [
        (len(users), pytest.approx(len(set(users)), rel=0.04)) for users in weekly_users
    ]


def test_heavy_hitters_are_within_error_bounds(shop, views):
    heavy_hitters = collect_tuples(sketches.find_daily_heavy_hitters(shop))
    for day in range(3):
        exact_counts = Counter(item for _, item, ts in views if ts // DAY == day)
        total = exact_counts.total()
        reported = {
            item: counts for date, item, *counts in heavy_hitters if date.day == day + 1
        }
        assert {item for item, n in exact_counts.items() if n >= 0.005 * total} <= set(
            reported
        )
        for item, (estimate, day_views) in reported.items():
            assert day_views == total
            assert exact_counts[item] >= 0.004 * total
            assert abs(estimate - exact_counts[item]) <= 0.001 * total
