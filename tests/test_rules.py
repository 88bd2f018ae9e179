"""Tests for the ranking, login and order rules on synthetic data small enough to verify by hand."""

from collections import Counter

import pytest

from footfall.analytics import logins, orders, shoppers
from footfall.jobs import rankings
from tests.rows import (
    add_text_file,
    events,
    make_paths,
    collect_tuples,
    read_text_output,
)

LOGIN_SCHEMA = "user_id bigint, status string"
ORDER_SCHEMA = "order_id bigint, event_type string"
ALERT = ("error", "Exists danger behavior!!!")

# 2023-11-14 22:20:00 UTC.
START = 1_700_000_400
ITEM_LINES = [
    "1,10,1,pv,1700000400",
    "2,10,1,pv,1700000401",
    "2,10,1,pv,1700000401",
    "3,20,2,pv,1700000410",
    "4,30,3,pv,1700000420",
    "5,40,4,pv,1700000699",
    "5,40,4,buy,1700000699",
    "6,40,4,pv,1700000700",
]
LOG_LINES = [
    "10.0.0.1 - - 14/11/2023:22:20:00 +0000 GET /a",
    "10.0.0.2 - - 14/11/2023:22:20:04 +0000 GET /a",
    "10.0.0.1 - - 14/11/2023:22:20:02 +0800 GET /b",
    "10.0.0.1 - - 14/11/2023:22:20:03 +0000 POST /b",
    "10.0.0.3 - - 14/11/2023:22:20:05 +0000 GET /a?x=1",
]


def parse_histories(*histories: str) -> list[tuple]:
    """Parse strings like ``"error 0, success 1"`` into rows keyed by each string's 0-based index."""
    return [
        (key, event.split()[0], int(event.split()[1]))
        for key, history in enumerate(histories)
        for event in history.split(",")
    ]


def test_item_ranking_counts_duplicates_and_breaks_ties_by_item_id(spark, tmp_path):
    source = add_text_file(tmp_path / "in", ITEM_LINES)
    ranking_df = rankings.hot_items(
        spark, source, **make_paths(tmp_path, "output", "quarantine")
    )
    expected_rankings = (
        [[(10, 3), (20, 1), (30, 1)]] + [[(10, 3), (40, 2), (20, 1)]] * 11 + [[(40, 1)]]
    )
    assert collect_tuples(ranking_df) == [
        (START + 300 * window, rank, *entry)
        for window, entries in enumerate(expected_rankings, 1)
        for rank, entry in enumerate(entries, 1)
    ]


def test_item_report_is_written_in_window_order(spark, tmp_path):
    source = add_text_file(tmp_path / "in", ITEM_LINES)
    reports_df = rankings.hot_items_report(
        spark, source, **make_paths(tmp_path, "output", "quarantine")
    )
    blocks = [report for _, report in collect_tuples(reports_df)]
    assert blocks[0] == (
        "=====================================\n"
        "Time: 2023-11-14 22:25:00.0\n"
        "No0: GoodsId=10 ViewCount=3\n"
        "No1: GoodsId=20 ViewCount=1\n"
        "No2: GoodsId=30 ViewCount=1\n"
        "=====================================\n\n"
    )
    assert read_text_output(tmp_path / "output") == "".join(blocks)


def test_url_report_parses_and_formats_timestamps_in_log_time_zone(spark, tmp_path):
    source = add_text_file(tmp_path / "in", LOG_LINES)
    paths = make_paths(tmp_path, "output", "quarantine")
    reports = collect_tuples(
        rankings.hot_urls_report(spark, source, zone="Asia/Shanghai", **paths)
    )
    assert len(reports) == 13
    assert reports[0] == (
        START + 5 - 8 * 3600,
        "=====================\n"
        "Time: 2023-11-14 22:20:05.0\n"
        "No1: URL: /a Views: 2\n"
        "No2: URL: /b Views: 1\n"
        "=====================\n",
    )


def test_five_rapid_failures_raise_one_burst_alert_and_four_pair_alerts(spark):
    rows = parse_histories(
        "error 0, error 1, error 2, error 3, error 4", "success 5", "error 6"
    )
    attempts_df = events(spark, LOGIN_SCHEMA, rows)
    columns = ("user_id", "code", "alert_type", "message")
    assert collect_tuples(
        logins.detect_buffered_failure_bursts(attempts_df), *columns
    ) == [(0, 1, *ALERT)]
    assert (
        collect_tuples(logins.detect_consecutive_failures(attempts_df), *columns)
        == [(0, 500, *ALERT)] * 4
    )
    assert collect_tuples(logins.find_accounts_over_failure_threshold(attempts_df)) == [
        (0, 5)
    ]


def test_rolling_rule_detects_burst_missed_by_buffered_rule(spark):
    rows = parse_histories(
        "error 0, error 1, error 2, error 3, error 4",
        "error 0, error 1, error 2, error 3",
        "error 0, error 1, success 2, error 3, error 4, error 5",
        "error 0, error 4, error 6, error 7, error 8, error 9",
        "error 3597, error 3599, error 3600, error 3601, error 3602",
    )
    attempts_df = events(spark, LOGIN_SCHEMA, rows)
    assert collect_tuples(logins.detect_buffered_failure_bursts(attempts_df)) == [
        (0, 5, 5, 1, *ALERT),
        (2, 5, 5, 1, *ALERT),
        (4, 3602, 5, 1, *ALERT),
    ]
    rolling_alerts = collect_tuples(
        logins.detect_rolling_failure_bursts(attempts_df), "user_id", "ts"
    )
    assert rolling_alerts == [(0, 4), (2, 5), (3, 9), (4, 3602)]


def test_consecutive_failures_must_be_adjacent_and_under_time_limit(spark):
    rows = parse_histories(
        "error 0, error 4",
        "error 0, error 5",
        "error 0, success 1, error 2",
        "error 0, error 0",
        "error 2, error 1, error 0",
    )
    alerts_df = logins.detect_consecutive_failures(
        events(spark, LOGIN_SCHEMA, rows)
    ).drop("second_seq")
    expected_pairs = [(0, 0, 4), (3, 0, 0), (4, 0, 1), (4, 1, 2)]
    assert collect_tuples(alerts_df) == [
        (*pair, 500, *ALERT) for pair in expected_pairs
    ]


def test_each_create_event_has_one_outcome(spark):
    rows = parse_histories(
        "create 0, pay 899",
        "create 0, pay 900",
        "create 0, cancel 5, pay 10, pay 20",
        "create 0, create 5, pay 10",
        "pay 5, create 5",
        "pay 0",
    )
    paid = ("Success", 0)
    timed_out = ("Request-timed-out", 1)
    assert collect_tuples(
        orders.compute_order_outcomes(events(spark, ORDER_SCHEMA, rows)).drop(
            "create_seq"
        )
    ) == [
        (0, 0, 899, *paid),
        (1, 0, None, *timed_out),
        (2, 0, 10, *paid),
        (3, 0, 10, *paid),
        (3, 5, 10, *paid),
        (4, 5, None, *timed_out),
    ]


def test_funnel_requires_ordered_steps_within_one_day(spark):
    rows = parse_histories(
        "pv 0, cart 1, buy 86399",
        "pv 0, cart 1, buy 86400",
        "pv 0, buy 1, cart 2",
        "cart 0, pv 0, buy 2",
        "pv 0, pv 9, cart 86400",
    )
    events_df = events(spark, "user_id bigint, behavior string", rows).selectExpr(
        "*", "7 AS item_id"
    )
    assert collect_tuples(shoppers.conversion_funnel(events_df).drop("view_date")) == [
        (5, 3, 1, pytest.approx(0.2))
    ]


def test_throttling_counts_all_suppressed_alerts(spark):
    rows = [(1, "error", ts) for ts in range(0, 1300, 2)] + [(1, "error", 602)]
    sent_alerts = collect_tuples(
        logins.throttle_failure_alerts(events(spark, LOGIN_SCHEMA, rows))
    )
    alerts_per_period = Counter((ts - 2) // 600 for _, _, ts in rows[1:])
    assert sent_alerts == [
        (1, 2 + 600 * period, count - 1) for period, count in alerts_per_period.items()
    ]
