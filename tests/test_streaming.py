"""Streaming job tests: output timing, late and duplicate input, and checkpoint recovery.

Each ``catch_up`` call restarts the query from its checkpoint. The logins, addresses
and malformed records are synthetic test data.
"""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from footfall.functions.time import MAX_EPOCH_SECONDS
from footfall.plans.catalog import QUERIES
from footfall.session import SHUFFLE_PARTITIONS, session_settings
from footfall.sources.lines import NUMBERED_LINES_SCHEMA
from footfall.sources.records import (
    ITEM_EVENTS_SCHEMA,
    LOGIN_EVENTS_SCHEMA,
    ORDER_EVENTS_SCHEMA,
)
from footfall.sources.topic import TOPIC_RECORDS_SCHEMA
from footfall.sources.validation import InvalidInput
from footfall.sources.warehouse import SCHEMAS, Warehouse
from footfall.streaming import alerts, console, feeds, items, notices, rankings, web
from footfall.streaming.event_time import send_heartbeat
from footfall.streaming.job import NO_DATA_MICRO_BATCHES
from footfall.streaming.replay import Replay, plan_deliveries, replaying
from tests.comparison import assert_matches_sql
from tests.odd_rows import build_edge_case_warehouse
from tests.rows import (
    add_text_file,
    add_parquet_file,
    log_line,
    with_seq,
    make_paths,
    collect_tuples,
    read_text_output,
)

DAY = 86400


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with session_settings(spark, {SHUFFLE_PARTITIONS: 2}):
        yield


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def build(spark, tmp_path, inbox):
    """Return a builder for jobs that read from ``inbox``, with one directory per named output."""

    def build_job(job_factory, *outputs, **options):
        return job_factory(
            spark, str(inbox), **make_paths(tmp_path, "checkpoint", *outputs), **options
        )

    return build_job


def read_state(job, operator_id=0):
    return job.spark.read.load(
        f"{job.checkpoint}/output", "statestore", operatorId=operator_id
    )


def count_state_rows(job, operator_id=0):
    return read_state(job, operator_id).count()


def set_aside(job, rejects_path, *columns):
    return collect_tuples(
        job.spark.read.parquet(str(rejects_path)), *columns, "reject_reason"
    )


def make_topic_record(offset, line, partition=0, appended=None):
    return (partition, offset, None, line and line.encode(), appended or 1000 + offset)


def test_window_is_emitted_once_when_any_event_type_closes_it(build, inbox, tmp_path):
    job = build(
        rankings.hot_items, "output", "quarantine", "reports", size=600, lateness=0
    )
    add_text_file(inbox, ["1,7,1,pv,0", "1,8,1,pv,299", "header"])
    job.catch_up()
    assert collect_tuples(job.results()) == []

    add_text_file(inbox, ["1,8,1,pv,299", "1,9,1,cart,300"])
    job.catch_up()
    assert collect_tuples(job.results()) == [(300, 1, 8, 2), (300, 2, 7, 1)]
    assert "No0: GoodsId=8 ViewCount=2\nNo1: GoodsId=7" in read_text_output(
        tmp_path / "reports"
    )

    job.finish()
    assert collect_tuples(job.results())[2:] == [(600, 1, 8, 2), (600, 2, 7, 1)]
    assert set_aside(job, tmp_path / "quarantine", "raw_line") == [
        ("header", "too_short")
    ]
    assert count_state_rows(job) == 0


def test_ranking_stores_one_rocksdb_state_row_per_key_and_slide(build, inbox):
    job = build(rankings.hot_requests, "output", "quarantine")
    add_text_file(inbox, [log_line(ts, url) for ts in (100, 101, 105) for url in "ab"])
    job.catch_up()
    assert count_state_rows(job) == 4
    assert "RocksDB" in Path(job.checkpoint, "output/offsets/0").read_text()


def test_replay_preserves_byte_order_mark(spark, tmp_path):
    lines = with_seq([("\ufeff1,2,3,pv,5",), ("1,9,3,pv,5",)])
    add_parquet_file(tmp_path / "item_lines.parquet", NUMBERED_LINES_SCHEMA, lines)
    result_df = QUERIES["stream_hot_items"].run(spark, str(tmp_path))
    assert collect_tuples(result_df, "item_id") == [(9,)] * 12


def test_late_request_counts_only_in_open_windows(build, inbox, caplog, tmp_path):
    job = build(rankings.hot_requests, "output", "quarantine", by="ip", size=15)
    for batch in (
        [(100, "GET"), (114, "POST")],
        [(101, "GET"), (115, "POST")],
        [(102, "GET")],
    ):
        add_text_file(inbox, [log_line(ts, method=method) for ts, method in batch])
        job.catch_up()
    job.finish()
    assert collect_tuples(job.results(), "window_end", "view_count") == [
        (105, 2),
        (110, 3),
        (115, 3),
    ]
    assert "1 rows came late" in caplog.text
    assert set_aside(job, tmp_path / "quarantine", "raw_line") == [
        (log_line(102), "partly_late")
    ]


def test_running_job_logs_and_stores_dropped_late_rows(
    spark, build, inbox, caplog, tmp_path
):
    job = build(items.category_counts, "output")
    add_parquet_file(inbox, ITEM_EVENTS_SCHEMA, [(1, 1, 7, 1, "pv", DAY)])
    job.catch_up()
    out_of_order_times = [DAY - 301, 5, DAY - 60]
    add_parquet_file(
        inbox,
        ITEM_EVENTS_SCHEMA,
        with_seq([(1, 7, 1, "pv", t) for t in out_of_order_times], 2),
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job.run, interval=1)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        future.result()
    assert "2 rows came late" in caplog.text
    rejects = set_aside(job, tmp_path / "checkpoint/rejects", "seq")
    assert rejects == [(2, "partly_late"), (3, "too_late")]


def test_console_watch_prints_new_job_output(spark, build, inbox, tmp_path):
    add_parquet_file(inbox, ORDER_EVENTS_SCHEMA, [(1, 7, "create", 5)])
    build(feeds.load_orders, "output", "rejects").catch_up()
    watcher = console.watch(spark, str(tmp_path / "output"))
    watcher.catch_up()
    assert "part-" in Path(watcher.checkpoint, "output/sources/0/0").read_text()
    assert collect_tuples(watcher.results()) == [(1, 7, "create", 5)]


def test_late_record_counts_once_in_open_windows(build, inbox):
    job = build(rankings.hot_items_from_topic, "output", "quarantine", size=600)
    first = make_topic_record(0, "1,7,1,pv,10")
    late = make_topic_record(2, "1,7,1,pv,20")
    for records in (
        [first, make_topic_record(1, "1,7,1,fav,400")],
        [first, late],
        [late],
    ):
        add_parquet_file(inbox, TOPIC_RECORDS_SCHEMA, records)
        job.catch_up()
    job.finish()
    assert collect_tuples(job.results(), "window_end", "view_count") == [
        (300, 1),
        (600, 2),
    ]
    assert count_state_rows(job, 0) == count_state_rows(job, 1) == 0


def test_audited_ranking_reports_dropped_requests(build, inbox, tmp_path):
    job = build(web.audited_hot_urls, "output", "quarantine", size=10)
    for start_seq, timestamps in ((0, [100, 115, 101]), (3, [120, 102])):
        add_parquet_file(
            inbox,
            NUMBERED_LINES_SCHEMA,
            with_seq(zip(map(log_line, timestamps)), start_seq),
        )
        job.catch_up()
    assert collect_tuples(job.results()) == [(105, 1, "/", 1, 2), (110, 1, "/", 2, 1)]
    progress_df = job.spark.read.parquet(str(tmp_path / "output/progress"))
    assert collect_tuples(progress_df, "batch", "late_requests", "lost_requests") == [
        (0, 1, 0),
        (1, 2, 1),
    ]


def test_audited_ranking_fails_on_out_of_order_files(build, inbox):
    job = build(web.audited_hot_urls, "output", "quarantine")
    add_parquet_file(inbox, NUMBERED_LINES_SCHEMA, [(5, log_line(200))])
    job.catch_up()
    add_parquet_file(inbox, NUMBERED_LINES_SCHEMA, [(4, log_line(100))])
    with pytest.raises(StreamingQueryException, match="out of seq order"):
        job.catch_up()


def test_sessions_are_merged_before_the_shuffle(build, inbox, capsys):
    add_text_file(inbox, [log_line(1000)])
    with build(web.visits, "output", "quarantine")._started(
        {}, availableNow=True
    ) as query:
        query.awaitTermination()
        query.explain()
    assert "MergingSessions" in capsys.readouterr().out.rpartition("Exchange")[2]


def test_out_of_order_request_merges_two_sessions(build, inbox):
    job = build(web.visits, "output", "quarantine", lateness=700)
    add_text_file(inbox, [log_line(1000), log_line(1600), log_line(1901)])
    job.catch_up()
    add_text_file(inbox, [log_line(1300, method="POST")])
    job.finish()
    assert collect_tuples(job.results().drop("ip")) == [
        (1000, 1600, 3, 2),
        (1901, 1901, 1, 1),
    ]


def test_burst_alert_is_emitted_without_another_login_from_the_user(build, inbox):
    job = build(alerts.login_burst_alerts, "output", lateness=0)
    add_parquet_file(
        inbox,
        LOGIN_EVENTS_SCHEMA,
        with_seq((1, "a", "error", t) for t in (100, 101, 102)),
    )
    job.catch_up()
    second_batch = [
        (1, "a", "error", 102),
        (1, "a", "error", 105),
        (2, "b", "success", 130),
    ]
    add_parquet_file(inbox, LOGIN_EVENTS_SCHEMA, with_seq(second_batch, 3))
    job.catch_up()
    assert collect_tuples(job.results(), "user_id", "flush_ts", "failure_count") == [
        (1, 105, 5)
    ]
    assert count_state_rows(job) == 0


def test_invalid_logins_are_written_to_rejects(build, inbox, tmp_path):
    job = build(alerts.login_burst_alerts, "output", "rejects")
    add_parquet_file(
        inbox,
        LOGIN_EVENTS_SCHEMA,
        with_seq([(None, "a", "error", 5), (1, "a", "error", -5)]),
    )
    job.catch_up()
    rejects_df = job.spark.read.parquet(str(tmp_path / "rejects"))
    assert collect_tuples(rejects_df, "seq", "reject_reason") == [
        (0, "no_user"),
        (1, "bad_time"),
    ]


def test_missing_column_fails_schema_validation(build, inbox):
    add_parquet_file(
        inbox, "seq bigint, user_id bigint, event_time bigint", [(1, 1, 5)]
    )
    with pytest.raises(InvalidInput, match="status"):
        build(alerts.login_burst_alerts, "output")


@pytest.mark.parametrize(
    "schema, row",
    [
        ("seq bigint, order_id bigint, event_time bigint", (2, 7, 5)),
        (
            "seq bigint, order_id int, event_type string, event_time bigint",
            (2, 7, "pay", 5),
        ),
    ],
)
def test_schema_drift_fails_the_stream(build, inbox, schema, row):
    job = build(feeds.load_orders, "output", "rejects")
    add_parquet_file(inbox, ORDER_EVENTS_SCHEMA, [(1, 7, None, 5)])
    job.catch_up()
    add_parquet_file(inbox, schema, [row])
    add_parquet_file(inbox, ORDER_EVENTS_SCHEMA, [(3, 7, "pay", 5)])
    with pytest.raises(StreamingQueryException, match="InvalidInput"):
        job.catch_up()
    assert collect_tuples(job.results(), "seq") == [(1,)]


def test_out_of_order_success_suppresses_consecutive_failure_alert(build, inbox):
    job = build(alerts.login_consecutive_alerts, "output", lateness=20)
    failures = [(user, "a", "error", t) for user in (1, 2) for t in (103, 106)]
    add_parquet_file(
        inbox, LOGIN_EVENTS_SCHEMA, with_seq([*failures, (3, "a", "success", 124)])
    )
    job.catch_up()
    add_parquet_file(
        inbox,
        LOGIN_EVENTS_SCHEMA,
        [(9, 1, "a", "success", 104), (10, 3, "a", "success", 130)],
    )
    job.catch_up()
    assert collect_tuples(job.results(), "user_id", "first_ts", "second_ts") == [
        (2, 103, 106)
    ]


def test_purchase_is_buffered_until_login_stream_catches_up(spark, tmp_path, inbox):
    item_events_path = add_parquet_file(
        tmp_path / "shop", ITEM_EVENTS_SCHEMA, [(1, 7, None, 1, "buy", 2000)]
    )
    add_parquet_file(tmp_path / "shop", ITEM_EVENTS_SCHEMA, [(2, 8, 5, 1, "pv", DAY)])
    job = alerts.risky_purchases(
        spark,
        item_events_path,
        str(inbox),
        **make_paths(tmp_path, "output", "checkpoint"),
    )
    job.catch_up()
    failures = [(7, "a", "error", t) for t in (1100, 1101, 1500, 2000, 2001, 3000)]
    add_parquet_file(inbox, LOGIN_EVENTS_SCHEMA, with_seq(failures))
    add_parquet_file(tmp_path / "shop", ITEM_EVENTS_SCHEMA, [(3, 8, 5, 1, "pv", DAY)])
    job.catch_up()
    assert collect_tuples(job.results()) == [(1, 7, None, 2000, 3, 2000)]


def test_successes_are_emitted_immediately_and_timeouts_on_heartbeat(
    spark, build, inbox, tmp_path
):
    job = build(alerts.order_outcomes, "output", "rejects", lateness=0)
    order_events = [
        (1, "pay", 40),
        (1, "create", 0),
        (2, "create", 10),
        (3, "modify", 41),
    ]
    add_parquet_file(inbox, ORDER_EVENTS_SCHEMA, with_seq(order_events))
    job.catch_up()
    assert collect_tuples(job.results(), "order_id", "status") == [(1, "Success")]
    assert count_state_rows(job) == 3

    send_heartbeat(spark, job.checkpoint, 910)
    job.catch_up()
    add_parquet_file(
        inbox, ORDER_EVENTS_SCHEMA, [(8, 2, "pay", 20), (9, 4, "create", 10)]
    )
    job.finish()
    assert collect_tuples(job.results(), "order_id", "status") == [
        (1, "Success"),
        (2, "Request-timed-out"),
    ]
    assert set_aside(job, tmp_path / "rejects", "seq") == [
        (8, "too_late"),
        (9, "too_late"),
    ]
    assert count_state_rows(job) == 0


@pytest.mark.parametrize("options", [{}, {"lateness": 0}])
def test_late_events_are_accepted_while_order_outcome_is_pending(
    build, inbox, tmp_path, options
):
    job = build(alerts.order_outcomes, "output", "rejects", **options)
    order_events = [
        (1, "create", 100),
        (2, "create", 142),
        (3, "create", 103),
        (1, "pay", 141),
    ]
    for event in with_seq(order_events):
        add_parquet_file(inbox, ORDER_EVENTS_SCHEMA, [event])
        job.catch_up()
    job.finish()
    assert collect_tuples(job.results(), "order_id", "pay_ts") == [
        (1, 141),
        (2, None),
        (3, None),
    ]
    assert set_aside(job, tmp_path / "rejects") == []


def test_hot_order_key_is_distributed_across_state_partitions(build, inbox, as_if_huge):
    job = build(alerts.order_outcomes, "output", lateness=0)
    add_parquet_file(
        inbox,
        ORDER_EVENTS_SCHEMA,
        with_seq((1, ["create", "pay"][t % 2], t) for t in range(60)),
    )
    job.catch_up()
    assert collect_tuples(job.results(), "create_ts", "pay_ts") == [
        (t, t + 1) for t in range(0, 60, 2)
    ]
    assert all(
        count < 45
        for _, count in read_state(job).groupBy("partition_id").count().collect()
    )


def test_notices_include_seq_of_triggering_event(build, inbox, tmp_path):
    job = build(notices.order_notices, "destination", "rejects")
    first_batch = [
        (1, "create", 0),
        (1, "pay", 5),
        (2, "create", 5),
        (3, "pay", 6),
        (3, "pay", 905),
    ]
    add_parquet_file(inbox, ORDER_EVENTS_SCHEMA, with_seq(first_batch))
    job.catch_up()
    assert collect_tuples(job.results()) == [(0, 1, "Success", 0, 5, 3)]

    second_batch = [
        (3, "create", 5),
        (4, "create", 906),
        (2, "pay", 7),
        (5, "create", 5),
    ]
    add_parquet_file(inbox, ORDER_EVENTS_SCHEMA, with_seq(second_batch, 5))
    job.finish()
    assert collect_tuples(job.results())[1:] == [
        (2, 2, "Request-timed-out", 1, 905, 6),
        (5, 3, "Success", 0, 6, 5),
        (6, 4, "Request-timed-out", 1, 1806, None),
        (8, 5, "Late", None, None, 8),
    ]
    assert set_aside(job, tmp_path / "rejects", "seq") == [
        (7, "too_late"),
        (8, "too_late"),
    ]


def test_events_that_cannot_affect_notices_are_pruned_before_sorting(
    build, inbox, monkeypatch
):
    sorted_seqs = []

    def spy_timeline_of(df, keys, *order_by, original_timeline_of=notices.Timeline.of):
        if keys == ["order_id"]:
            sorted_seqs.append([seq for (seq,) in collect_tuples(df, "seq")])
        return original_timeline_of(df, keys, *order_by)

    monkeypatch.setattr(notices.Timeline, "of", spy_timeline_of)
    job = build(notices.order_notices, "destination")
    first_batch = [
        (1, "create", 99),
        (1, "pay", 99),
        (2, "create", 100),
        (3, "modify", 1000),
    ]
    add_parquet_file(inbox, ORDER_EVENTS_SCHEMA, with_seq(first_batch))
    job.catch_up({NO_DATA_MICRO_BATCHES: False})
    add_parquet_file(inbox, ORDER_EVENTS_SCHEMA, [(4, 3, "pay", 1001)])
    job.catch_up()
    assert sorted_seqs == [[0, 1, 2], [2, 4]]
    assert collect_tuples(job.results(), "create_seq", "due_ts", "release_seq") == [
        (0, 99, 2),
        (2, 1000, 4),
    ]


def test_notices_handle_nulls_duplicates_and_empty_files(build, inbox, tmp_path):
    job = build(notices.order_notices, "destination", "rejects")
    add_parquet_file(inbox, ORDER_EVENTS_SCHEMA, [])
    job.catch_up()
    assert collect_tuples(job.results()) == []

    duplicated_rows = with_seq(
        [(1, "pay", 7), (2, None, 8), (1, "create", 5), (3, "pay", 6)]
    )
    invalid_rows = with_seq([(None, "create", 9000), (4, "create", None)], 4)
    add_parquet_file(
        inbox,
        ORDER_EVENTS_SCHEMA,
        [*duplicated_rows, *duplicated_rows, *invalid_rows, (None, 5, "create", 9)],
    )
    job.catch_up()
    assert collect_tuples(job.results()) == [(2, 1, "Success", 0, 7, 2)] * 2
    expected_rejects = [
        (3, "too_late"),
        (3, "too_late"),
        (4, "no_order"),
        (5, "bad_time"),
    ]
    assert set_aside(job, tmp_path / "rejects", "seq") == expected_rejects


def test_notices_match_sql_across_long_event_time_gaps(spark, tmp_path, any_size):
    rng = random.Random(1)
    now = 1000
    order_events = []
    for _ in range(400):
        now += rng.choices([0, 1, 200, 9000], [8, 8, 8, 1])[0]
        lag = rng.choice([0, 0, 1, 300, 899, 900, 901])
        order_events.append(
            (rng.randrange(4), rng.choice(["create", "pay"]), now - lag)
        )
    for name, schema in SCHEMAS.items():
        rows = with_seq(order_events) if name == "order_events" else []
        add_parquet_file(tmp_path / f"{name}.parquet", schema, rows)
    query = QUERIES["stream_order_notices"]
    warehouse = str(tmp_path)
    assert assert_matches_sql(query.run(spark, warehouse), query.sql, warehouse) > 0


@pytest.mark.parametrize(
    "describe, feed, query",
    [
        (alerts.login_burst_alerts, "login_events", "login_failure_alerts"),
        (alerts.login_consecutive_alerts, "login_events", "login_consecutive_alerts"),
        (alerts.order_outcomes, "order_events", "order_outcomes"),
    ],
)
def test_out_of_order_events_within_allowed_lateness_match_batch_results(
    spark, tmp_path, describe, feed, query
):
    warehouse = build_edge_case_warehouse(tmp_path, seed=2)
    arrival_time = F.col("event_time") + F.pmod(F.hash("seq"), F.lit(600))
    with replaying(spark) as replay:
        source = replay.feed(Warehouse(spark, warehouse).table(feed), arrival_time)
        result_df = replay.run(
            describe, source, lateness=600, **make_paths(tmp_path, "output")
        )
    assert assert_matches_sql(result_df, QUERIES[query].sql, warehouse) > 0


def test_large_feeds_are_replayed_in_more_batches(spark, tmp_path, monkeypatch):
    rows_per_task = 210 / spark.sparkContext.defaultParallelism
    monkeypatch.setattr("footfall.streaming.replay._MAX_ROWS_PER_TASK", rows_per_task)
    warehouse = Warehouse(spark, build_edge_case_warehouse(tmp_path))
    assert (
        plan_deliveries(warehouse.table("item_events"), F.col("event_time")).count == 5
    )
    query = QUERIES["stream_risky_purchases"]
    assert (
        assert_matches_sql(
            query.run(spark, warehouse.folder), query.sql, warehouse.folder
        )
        > 0
    )


def test_routing_recovers_from_failure_between_sink_writes(build, inbox, monkeypatch):
    def fail_on_timed_out_write(df, path, batch_id, original_write=alerts.write_batch):
        if path.endswith("timed_out"):
            raise InterruptedError
        original_write(df, path, batch_id)

    order_events = [
        (1, "create", 0),
        (1, "pay", 40),
        (2, "create", 10),
        (3, "modify", 5000),
    ]
    add_parquet_file(inbox, ORDER_EVENTS_SCHEMA, with_seq(order_events))
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(alerts, "write_batch", fail_on_timed_out_write)
        build(alerts.route_order_outcomes, "paid", "timed_out").catch_up()
    job = build(alerts.route_order_outcomes, "paid", "timed_out")
    job.catch_up()
    assert collect_tuples(job.results(), "route", "decided_ts") == [
        ("paid", 40),
        ("timed_out", 910),
    ]


def test_events_are_deduplicated_across_batches(build, inbox):
    job = build(feeds.deduplicate_item_events, "output", lateness=60)
    event = (None, 2, 3, "pv", 100)
    add_parquet_file(inbox, ITEM_EVENTS_SCHEMA, with_seq([event, (1, 2, 3, "pv", 160)]))
    job.catch_up()
    add_parquet_file(
        inbox, ITEM_EVENTS_SCHEMA, with_seq([event, (1, 2, 3, "pv", 1000)], 2)
    )
    job.catch_up()
    assert collect_tuples(job.results()) == [event, (1, 2, 3, "pv", 160)]
    assert count_state_rows(job) == 1


def test_topic_ingest_skips_history_and_redeliveries(build, inbox, tmp_path):
    add_parquet_file(inbox, TOPIC_RECORDS_SCHEMA, [make_topic_record(0, "1,1,1,pv,5")])
    for last_offset in (2, 3):
        job = build(feeds.ingest_topic, "output", "quarantine", starting="latest")
        records = [
            make_topic_record(1, None),
            make_topic_record(2, "1,2,1,pv,5"),
            make_topic_record(last_offset, "1,2,1,pv,5"),
        ]
        add_parquet_file(inbox, TOPIC_RECORDS_SCHEMA, records)
        job.catch_up()
    assert collect_tuples(job.results(), "record_offset", "item_id") == [(2, 2), (3, 2)]
    malformed_df = job.spark.read.parquet(str(tmp_path / "quarantine"))
    assert collect_tuples(malformed_df, "record_offset", "reject_reason") == [
        (1, "no_value")
    ]


@pytest.mark.parametrize("describe", [feeds.ingest_topic, items.item_totals])
def test_records_are_processed_once_regardless_of_append_time(
    build, inbox, tmp_path, describe
):
    newer_records = [
        make_topic_record(4, "1,7,1,pv,5", 0, 40 * DAY),
        make_topic_record(5, "1,8,1,pv,5", 0, MAX_EPOCH_SECONDS),
    ]
    older_records = [
        make_topic_record(0, "1,9,1,pv,5", 1, 10 * DAY),
        make_topic_record(1, "cut", 1, 10 * DAY),
    ]
    for records in (
        newer_records,
        older_records,
        [*newer_records, *older_records, make_topic_record(2, "1,6,1,pv,5", 0, 1)],
    ):
        add_parquet_file(inbox, TOPIC_RECORDS_SCHEMA, records)
        job = build(describe, "output", "quarantine")
        job.catch_up()
    assert collect_tuples(job.results(), "item_id") == [(6,), (7,), (8,), (9,)]
    assert (
        job.results()
        .drop("partition_no", "record_offset", "item_id")
        .distinct()
        .count()
        == 1
    )
    assert set_aside(job, tmp_path / "quarantine", "record_offset") == [
        (1, "too_short")
    ]


def test_item_totals_write_only_updated_items(spark, build, inbox, tmp_path):
    job = build(items.item_totals, "output", "quarantine")
    add_parquet_file(
        inbox,
        TOPIC_RECORDS_SCHEMA,
        [make_topic_record(item, f"1,{item},1,pv,5") for item in range(50)],
    )
    job.catch_up()
    files_before = set((tmp_path / "output").rglob("part-*"))
    add_parquet_file(
        inbox, TOPIC_RECORDS_SCHEMA, [make_topic_record(50, "1,7,1,cart,9")]
    )
    job.catch_up()
    files_after = set((tmp_path / "output").rglob("part-*"))
    assert files_before < files_after
    assert collect_tuples(
        spark.read.parquet(*map(str, files_after - files_before)), "item_id"
    ) == [(7,)]
    assert collect_tuples(job.results().where("item_id = 7")) == [(7, 1, 1, 0, 9)]


def test_late_record_reduces_offset_gap_in_another_hour(build, inbox, as_if_huge):
    job = build(feeds.topic_health, "output")
    first = make_topic_record(0, "1,7,1,pv,4", appended=10)
    last = make_topic_record(9, None, appended=3600)
    add_parquet_file(inbox, TOPIC_RECORDS_SCHEMA, [first, last, last])
    job.catch_up()
    assert collect_tuples(job.results()) == [
        (0, 0, 1, 0, 0, 0, 6),
        (0, 3600, 1, 1, 1, 8, None),
    ]

    add_parquet_file(
        inbox,
        TOPIC_RECORDS_SCHEMA,
        [first, *(make_topic_record(offset, "1,7,1,pv,5", 0, 20) for offset in (1, 6))],
    )
    job.catch_up()
    assert collect_tuples(job.results()) == [
        (0, 0, 3, 1, 0, 4, 15),
        (0, 3600, 1, 1, 1, 2, None),
    ]


def test_item_totals_are_idempotent_on_batch_retry(build, inbox, monkeypatch):
    def fail_after_gaps_write(table, *args, original_add=items.AccumulatingTable.add):
        original_add(table, *args)
        if table.path.endswith("gaps"):
            raise InterruptedError

    job = build(items.item_totals, "output", "quarantine")
    add_parquet_file(
        inbox,
        TOPIC_RECORDS_SCHEMA,
        [make_topic_record(0, f"1,7,1,pv,{DAY}"), make_topic_record(1, "1,8,1,fav,9")],
    )
    job.catch_up()
    add_parquet_file(
        inbox,
        TOPIC_RECORDS_SCHEMA,
        [make_topic_record(0, f"1,7,1,pv,{DAY}"), make_topic_record(2, "1,7,1,buy,0")],
    )
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(items.AccumulatingTable, "add", fail_after_gaps_write)
        job.catch_up()
    job.catch_up()
    assert collect_tuples(job.results()) == [(7, 1, 0, 1, DAY), (8, 0, 0, 0, 9)]


def test_provisional_ranking_is_updated_until_window_closes(build, inbox):
    job = build(
        items.early_hot_items, "output", "quarantine", size=300, top=1, lateness=0
    )
    batches = [
        [(0, 7, 10), (1, 7, 11), (2, 8, 12)],
        [(2, 8, 12), (3, 8, 20), (4, 8, 21)],
    ]
    for views in [*batches, [(5, 9, 300)]]:
        add_parquet_file(
            inbox,
            TOPIC_RECORDS_SCHEMA,
            [
                make_topic_record(offset, f"1,{item},1,pv,{t}")
                for offset, item, t in views
            ],
        )
        job.catch_up()
    assert collect_tuples(job.results()) == [
        (0, 12, 300, 1, 7, 2, True),
        (1, 21, 300, 1, 8, 3, True),
        (2, 300, 300, 1, 8, 3, False),
        (2, 300, 600, 1, 9, 1, True),
    ]


def test_blocklist_entry_is_emitted_once_when_view_limit_is_reached(build, inbox):
    job = build(items.view_flood_blocklist, "output", limit=3, lateness=50)
    for start_seq, timestamps in ((0, [10, 130, 140]), (3, [120, 200])):
        add_parquet_file(
            inbox,
            ITEM_EVENTS_SCHEMA,
            with_seq([(1, 7, 1, "pv", t) for t in timestamps], start_seq),
        )
        job.catch_up()
    assert collect_tuples(job.results(), "blocked_ts") == [(130,)]

    next_day_views = [(1, 7, 1, "pv", DAY + t) for t in (5, 5, 5, 5, 100)]
    add_parquet_file(inbox, ITEM_EVENTS_SCHEMA, with_seq(next_day_views, 5))
    job.catch_up()
    assert collect_tuples(job.results(), "blocked_ts") == [(130,), (DAY + 5,)]
    assert count_state_rows(job) == 1


def test_blocklist_state_is_bounded_and_any_event_type_can_trigger_eviction(
    build, inbox
):
    job = build(items.view_flood_blocklist, "output")
    add_parquet_file(
        inbox,
        ITEM_EVENTS_SCHEMA,
        with_seq((1, 7, 1, "pv", 5000 - t) for t in range(5000)),
    )
    job.catch_up()
    assert collect_tuples(job.results(), "blocked_ts") == [(20,)]
    ((first_views,),) = read_state(job).select("value.*").collect()
    assert len(first_views) < 8 * 20 + 64

    add_parquet_file(inbox, ITEM_EVENTS_SCHEMA, [(5000, 2, 8, 1, "cart", 3 * DAY)])
    job.catch_up()
    assert count_state_rows(job) == 0


def test_pending_events_are_buffered_and_counted_once(spark, tmp_path, inbox):
    item_events_path = add_parquet_file(
        tmp_path / "shop", ITEM_EVENTS_SCHEMA, [(1, 7, 5, 1, "buy", 2000)]
    )
    failures = with_seq((7, "a", "error", t) for t in (1990, 1995, 2000))
    job = alerts.risky_purchases(
        spark,
        item_events_path,
        str(inbox),
        **make_paths(tmp_path, "output", "checkpoint"),
    )
    add_parquet_file(inbox, LOGIN_EVENTS_SCHEMA, failures)
    job.catch_up()
    assert count_state_rows(job) == 4

    add_parquet_file(inbox, LOGIN_EVENTS_SCHEMA, failures)
    job.finish()
    assert collect_tuples(job.results()) == [(1, 7, 5, 2000, 3, 2000)]
    assert count_state_rows(job) == 0


def test_replay_aligns_batch_boundaries_across_sources(spark):
    short_feed_df, long_feed_df = (
        spark.range(0, end).toDF("event_time") for end in (300, 3000)
    )
    with replaying(spark) as replay:
        short_feed_rows, long_feed_rows = (
            set(
                collect_tuples(
                    spark.read.parquet(source.replace("/arrived", "/waiting"))
                )
            )
            for source in replay.in_step(short_feed_df, long_feed_df)
        )
    assert len(short_feed_rows) == 300 and short_feed_rows < long_feed_rows


def test_replay_writes_state_snapshots_for_recovery(spark, tmp_path, inbox):
    views_path = add_parquet_file(
        inbox, ITEM_EVENTS_SCHEMA, with_seq((1, 7, 1, "pv", t) for t in range(30))
    )
    replay = Replay(spark, str(tmp_path))
    source = replay.records(spark.read.parquet(views_path))
    blocklist_df = replay.run(
        items.view_flood_blocklist, source, **make_paths(tmp_path, "output")
    )
    assert collect_tuples(blocklist_df, "blocked_ts") == [(19,)]
    snapshots = (tmp_path / "checkpoint/output/state/0/0").glob("*.zip")
    assert {"1", "2", "3"} <= {snapshot.stem for snapshot in snapshots}
