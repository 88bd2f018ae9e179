"""Boundary tests for the analytics queries, with hand-computed results. All events are synthetic."""

from datetime import date

from footfall.analytics import items, logins, orders, shoppers, web
from tests.rows import events, collect_tuples, table

DAY = 86400
FIRST_DAY = date(1970, 1, 1)
SECOND_DAY = date(1970, 1, 2)


def make_item_events(spark, rows):
    return events(
        spark, "user_id bigint, item_id bigint, category_id int, behavior string", rows
    )


def make_login_events(spark, rows):
    return events(spark, "user_id bigint, ip string, status string", rows)


def make_order_events(spark, rows):
    return events(spark, "order_id bigint, event_type string", rows)


def test_trending_items_require_hour_over_hour_growth(spark):
    views = [(7, 3599), (7, 3600), (7, 7199), (8, 0), (8, 3600), (9, 7199), (9, 7200)]
    trending = items.trending_items(
        make_item_events(spark, [(1, item, 1, "pv", t) for item, t in views])
    )
    actual = [row[1:] for row in collect_tuples(trending) if row[0] == 7200]
    assert actual == [(1, 7, 2, 1, 1), (2, 9, 1, 0, 1)]


def test_one_missed_window_ends_a_streak(spark):
    rows = [(300, 2, 7, 5), (600, 1, 7, 4), (1200, 3, 7, 9), (900, 1, 8, 1)]
    schema = "window_end timestamp, rank int, item_id bigint, view_count bigint"
    assert collect_tuples(items.find_ranking_streaks(table(spark, schema, rows))) == [
        (7, 300, 600, 2, 1, 5),
        (7, 1200, 1200, 1, 3, 9),
        (8, 900, 900, 1, 1, 1),
    ]


def test_next_items_rank_by_shoppers_then_transitions_and_exclude_30_minute_gaps(spark):
    views = [(1, 7, 0), (1, 8, 1), (1, 7, 5000), (1, 7, 5001), (1, 8, 5002)]
    views += [(2, 7, 0), (2, 9, 1799), (3, 7, 0), (3, 9, 1), (4, 7, 0), (4, 8, 1800)]
    rows = [(user, item, 1, "pv", t) for user, item, t in views]
    assert collect_tuples(
        items.rank_next_viewed_items(make_item_events(spark, rows))
    ) == [(7, 1, 9, 2, 2), (7, 2, 8, 1, 2)]


def test_session_continues_after_exactly_30_minutes_of_inactivity(spark, any_size):
    rows = [(1, 7, 1, "pv", 0), (1, 7, 1, "buy", 1800), (1, None, 1, "fav", 3601)]
    actual = collect_tuples(shoppers.summarize_sessions(make_item_events(spark, rows)))
    assert actual == [(1, 0, 1800, 2, 1, 1, 1), (1, 3601, 3601, 1, 0, 0, 0)]


def test_cohorts_change_at_midnight(spark):
    visits = [(1, DAY - 1), (1, DAY), (1, DAY + 1), (2, 0), (3, DAY)]
    cohorts = shoppers.compute_cohort_retention(
        make_item_events(spark, [(user, 7, 1, "pv", t) for user, t in visits])
    )
    assert collect_tuples(
        cohorts, "cohort_date", "day_offset", "cohort_size", "retention"
    ) == [
        (FIRST_DAY, 0, 2, 1.0),
        (FIRST_DAY, 1, 2, 0.5),
        (SECOND_DAY, 0, 1, 1.0),
    ]


def test_rollup_subtotals_count_distinct_visitors(spark):
    rows = [
        (1, 7, 1, "pv", 0),
        (1, 7, 2, "pv", DAY),
        (None, 7, 1, "pv", 0),
        (2, 7, 1, "buy", DAY),
    ]
    rollup = collect_tuples(
        shoppers.traffic_rollup(make_item_events(spark, [*rows, (3, 7, None, "pv", 0)]))
    )
    assert [row for row in rollup if row[0] != "day_category"] == [
        ("category", None, 1, 2, 1, 1, 1),
        ("category", None, 2, 1, 1, 0, 0),
        ("day", FIRST_DAY, None, 2, 1, 0, 0),
        ("day", SECOND_DAY, None, 1, 1, 1, 1),
        ("total", None, None, 3, 1, 1, 1),
    ]


def test_dwell_time_excludes_30_minute_gaps(spark):
    rows = [(1, 7, 1, "pv", t) for t in (0, 0, 10, 1810)] + [(1, 7, 2, "cart", 3609)]
    assert collect_tuples(
        shoppers.compute_dwell_time_percentiles(make_item_events(spark, rows))
    ) == [(1, 3, 10, 1799, 1799)]


def test_spike_threshold_is_four_times_trailing_10_minute_mean(spark):
    baseline_requests = [("/a", 60)] * 15 + [("/b", 60)] * 16 + [("/c", 59)] * 16
    current_requests = [(url, 660) for url in ("/a", "/b", "/c")] * 6 + [
        ("/d", 660)
    ] * 4
    requests = events(
        spark,
        "method string, url string",
        [("GET", *r) for r in baseline_requests + current_requests],
    )
    spikes = [
        row
        for row in collect_tuples(web.detect_traffic_spikes(requests))
        if row[1] == 660
    ]
    assert spikes == [("/a", 660, 6, 1.5), ("/c", 660, 6, 0.0)]


def test_sweep_distinguishes_rules_and_includes_params_without_alerts(spark):
    failures = make_login_events(spark, [(1, "a", "error", t) for t in (0, 5, 6, 10)])
    assert collect_tuples(logins.sweep_burst_rule_params(failures, [5], [2, 3])) == [
        ("buffer", 5, 2, 2, 1),
        ("buffer", 5, 3, 0, 0),
        ("rolling", 5, 2, 3, 1),
        ("rolling", 5, 3, 1, 1),
    ]


def test_takeover_requires_consecutive_failures_then_success_within_a_minute(spark):
    rows = [(user, "a", "error", t) for user in (1, 2, 3, 4) for t in (10, 20, 30)]
    rows += [(1, "a", "success", 89), (2, "a", "success", 90), (3, "a", "locked", 15)]
    rows += [(3, "a", "success", 31), (4, "a", "success", 0), (4, "a", "success", 30)]
    actual = collect_tuples(
        logins.find_successes_after_failures(make_login_events(spark, rows)).drop("seq")
    )
    assert actual == [(1, "a", 89, 10, 3, True), (4, "a", 30, 10, 3, False)]


def test_login_attribution_expires_at_24_hours(spark):
    rows = [(1, "a", "success", 0), (2, "a", "success", 5), (2, "a", "success", 5)]
    rows += [(3, "a", "error", 6), (4, "unknown", "success", 0)]
    request_rows = [("a", "-", t) for t in (0, DAY - 1, DAY, DAY + 5)]
    request_rows += [("unknown", "-", 1), ("a", "9", 1)]
    requests = events(spark, "ip string, user_id string", request_rows)
    attributed_requests = logins.attribute_requests(
        requests, make_login_events(spark, rows)
    )
    actual = collect_tuples(attributed_requests, "seq", "user_id", "accounts")
    assert actual == [(0, 1, 1), (1, 2, 2), (2, 2, 1), (3, None, 0), (4, None, 0)]


def test_pending_order_interval_includes_creation_and_excludes_outcome(spark):
    rows = [
        (1, "create", 0),
        (1, "pay", 120),
        (2, "create", 1),
        (3, "create", 61),
        (3, "pay", 62),
    ]
    pending_counts = [(minute * 60, 1, 1) for minute in range(2, 16)]
    assert collect_tuples(
        orders.count_pending_orders(make_order_events(spark, rows))
    ) == [(0, 1, 0), (60, 2, 1), *pending_counts]


def test_timeout_rate_is_windowed_by_creation_time(spark):
    rows = [(1, "create", 299), (1, "pay", 1198), (2, "create", 300), (2, "pay", 1200)]
    rates = collect_tuples(orders.compute_timeout_rate(make_order_events(spark, rows)))
    assert rates[:2] == [(300, 1, 0, 0.0, 899.0), (600, 2, 1, 0.5, 899.0)]
    assert rates[-1] == (3900, 1, 1, 1.0, None)


def test_each_unmatched_payment_has_a_reason(spark):
    rows = [(1, "pay", 0), (1, "create", 0), (1, "pay", 899), (1, "pay", 899)]
    rows += [(2, "create", 0), (2, "pay", 900)]
    actual = collect_tuples(
        orders.unmatched_payments(make_order_events(spark, rows)), "seq", "reason"
    )
    assert actual == [(0, "no_create"), (3, "repeat"), (5, "overdue")]


def test_payment_percentiles_include_overdue_payments_and_skip_missing_ones(spark):
    rows = [(order, "create", 0) for order in range(5)] + [(9, "create", DAY)]
    rows += [(order, "pay", delay) for order, delay in enumerate([0, 10, 899, 900])]
    assert collect_tuples(
        orders.compute_payment_delay_percentiles(make_order_events(spark, rows))
    ) == [
        (FIRST_DAY, 5, 4, 3, 10, 900, 900),
        (SECOND_DAY, 1, 0, 0, None, None, None),
    ]
