"""Tests for the persisted output of batch jobs, including reruns and partial failures.

The malformed lines are synthetic and the failures are simulated.
"""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from footfall import storage
from footfall.analytics import items
from footfall.jobs import (
    alerts,
    archive,
    audiences,
    ingest,
    order_status,
    stored_ranking,
)
from footfall.jobs.category_history import update_category_history
from footfall.operators.skew import lookup
from footfall.session import session_settings
from footfall.sinks.accumulating import AccumulatingTable
from footfall.sinks.tables import write_batch, write_table
from footfall.sinks.topic import to_messages
from footfall.sinks.upsert import PartitionedTable
from footfall.sources import lines, topic
from footfall.sources.records import (
    ITEM_EVENTS_SCHEMA,
    LOGIN_EVENTS_SCHEMA,
    ORDER_EVENTS_SCHEMA,
)
from footfall.sources.validation import InvalidInput, filter_valid
from footfall.streaming import replay
from tests.odd_rows import BAD_LOG_LINES
from tests.rows import (
    add_text_file,
    add_parquet_file,
    log_line,
    with_seq,
    make_paths,
    collect_tuples,
    table,
)

DAY = 86400


def data_files(folder):
    return {file for file in folder.rglob("part-*") if "_changes" not in file.parts}


def test_ingest_partitions_by_date_and_is_idempotent(spark, tmp_path):
    source = add_text_file(
        tmp_path / "in", ["1,2,3,pv,5", "1,2,3,pv,5", f"1,2,3,,{DAY}", "", "1,2"]
    )
    paths = make_paths(tmp_path, "output", "quarantine")
    for _ in range(2):
        loaded_df = ingest.ingest_item_files(spark, source, **paths)
    assert collect_tuples(loaded_df, "ts", "behavior") == [
        (5, "pv"),
        (5, "pv"),
        (DAY, ""),
    ]
    assert {file.parent.name for file in data_files(tmp_path / "output")} == {
        "event_date=1970-01-01",
        "event_date=1970-01-02",
    }
    assert collect_tuples(spark.read.parquet(paths["quarantine"])) == [
        ("", "blank"),
        ("1,2", "too_short"),
    ]


def test_strict_ingest_fails_before_writing_output(spark, tmp_path):
    source = add_text_file(tmp_path / "in", [log_line(5), *BAD_LOG_LINES])
    paths = make_paths(tmp_path, "output", "quarantine")
    with pytest.raises(InvalidInput):
        ingest.ingest_access_log(spark, source, strict=True, **paths)
    assert not (tmp_path / "output").exists()
    quarantined = collect_tuples(spark.read.parquet(paths["quarantine"]), "raw_line")
    assert quarantined == sorted(zip(BAD_LOG_LINES))


def test_lines_round_trip_through_text_files(spark, tmp_path):
    rows = [("\ufeffheader",), ("\ufeffheader",), ("",), (" \t",), ("\ufeff",)]
    lines.write_lines(
        table(spark, "raw_line string", rows).coalesce(2), str(tmp_path / "text")
    )
    assert collect_tuples(lines.read_lines(spark, str(tmp_path / "text"))) == sorted(
        rows
    )


def test_unknown_time_zone_raises_instead_of_rejecting_lines(spark):
    with pytest.raises(Exception, match="Mars/Olympus"):
        lines.parse_access_log(table(spark, "raw_line string", []), "Mars/Olympus")


@pytest.mark.parametrize(
    "schema, fault",
    [
        (
            LOGIN_EVENTS_SCHEMA.replace("status", "state"),
            "status should be string but is missing",
        ),
        (
            LOGIN_EVENTS_SCHEMA.replace("user_id bigint", "user_id string"),
            "user_id should be bigint",
        ),
    ],
)
def test_load_enforces_declared_schema(spark, tmp_path, schema, fault):
    source = add_parquet_file(tmp_path / "in", schema, [])
    with pytest.raises(InvalidInput, match=fault):
        ingest.load_logins(spark, source, **make_paths(tmp_path, "output", "rejects"))


@pytest.mark.parametrize(
    "schema, row",
    [
        ("seq bigint, user_id bigint, ip string, event_time bigint", (3, 7, "a", 5)),
        (
            LOGIN_EVENTS_SCHEMA.replace("user_id bigint", "user_id int"),
            (3, 7, "a", "error", 5),
        ),
    ],
)
def test_load_fails_on_schema_mismatch_in_one_file(spark, tmp_path, schema, row):
    source = tmp_path / "log ins"
    paths = make_paths(tmp_path, "output", "rejects")
    add_parquet_file(source, LOGIN_EVENTS_SCHEMA, [(1, 7, "a", "error", 5)])
    add_parquet_file(source, LOGIN_EVENTS_SCHEMA, [(2, 7, "a", None, 5)])
    assert ingest.load_logins(spark, str(source), **paths).count() == 2
    add_parquet_file(source, schema, [row])
    with pytest.raises(InvalidInput):
        ingest.load_logins(spark, str(source), **paths)


def test_validation_reports_files_and_counts(spark, tmp_path):
    item_files = add_text_file(
        tmp_path / "items", ["1,2,3,pv,5", "x,2,3,pv,5", "x,2,3,pv,5"]
    )
    access_log = add_text_file(tmp_path / "log", [log_line(5, url="")])
    paths = make_paths(tmp_path, "quarantine", "summary")
    malformed_df = ingest.validate_lines(spark, item_files, access_log, **paths)
    source_dirs = [
        file.split("/")[-2] for (file,) in collect_tuples(malformed_df, "file")
    ]
    assert source_dirs == ["items", "items", "log"]
    assert collect_tuples(spark.read.parquet(paths["summary"])) == [
        ("access_lines", "empty_url", 1, 1),
        ("item_lines", None, 1, 3),
        ("item_lines", "bad_id", 2, 3),
    ]


def test_rerun_overwrites_both_order_outputs(spark, tmp_path):
    rows = [(1, "create", 0), (1, "pay", 100), (None, "create", 0), (2, "create", -1)]
    source = add_parquet_file(tmp_path / "in", ORDER_EVENTS_SCHEMA, with_seq(rows))
    paths = make_paths(tmp_path, "paid", "timed_out", "rejects")
    for deadline, expected_counts in ((900, [1, 0, 2]), (100, [0, 1, 2])):
        alerts.order_outcomes(spark, source, deadline=deadline, **paths)
        assert [
            spark.read.parquet(path).count() for path in paths.values()
        ] == expected_counts


def test_lines_round_trip_through_topic(spark, tmp_path):
    sent = ["1,2,3,pv,5", "", "1,2,3,pv,5", " ünïcode "]
    source = add_text_file(tmp_path / "in", sent)
    topic_dir = str(tmp_path / "topic")
    for name in ("hotitems", "other", "hotitems"):
        ingest.publish_lines(spark, source, topic_dir, name)
    records_df = topic.read_topic(spark, topic_dir).dropDuplicates(
        list(topic.POSITION_COLUMNS)
    )
    assert collect_tuples(records_df, "record_value") == sorted(
        (line.encode(),) for line in sent * 2
    )


def test_messages_match_kafka_connector_schema(spark):
    messages_df = to_messages(
        table(spark, "raw_line string", [("1, 2 ,3,pv,5\r",)]), "hotitems"
    )
    assert messages_df.dtypes == [
        ("topic", "string"),
        ("key", "binary"),
        ("value", "binary"),
    ]
    kafka_df = messages_df.selectExpr(
        "*", "4 AS partition", "9L AS offset", "now() AS timestamp"
    )
    parsed_df = filter_valid(topic.parse_topic(topic.from_kafka_columns(kafka_df)))
    assert collect_tuples(parsed_df, *topic.POSITION_COLUMNS, *lines.ITEM_COLUMNS) == [
        (4, 9, 1, 2, 3, "pv", 5)
    ]


def test_merge_inserts_only_new_events_without_rewriting_files(spark, tmp_path):
    paths = make_paths(tmp_path, "archive", "quarantine")
    first_source = add_text_file(tmp_path / "first", ["1,2,3,pv,5", f"1,2,3,pv,{DAY}"])
    second_source = add_text_file(
        tmp_path / "second", ["+1,02,3,pv,5", *[f"1,2,3,buy,{DAY}"] * 2]
    )
    archive.merge_item_files(spark, first_source, origin="first", **paths)
    files_before = data_files(tmp_path / "archive")
    for _ in range(2):
        merged_df = archive.merge_item_files(
            spark, second_source, origin="second", **paths
        )
    assert collect_tuples(merged_df, "ts", "origin") == [
        (5, "first"),
        (DAY, "first"),
        (DAY, "second"),
    ]
    files_after = data_files(tmp_path / "archive")
    assert files_before < files_after
    assert {file.parents[1].name for file in files_after - files_before} == {
        "event_date=1970-01-02"
    }


def test_refresh_matches_full_recompute_and_skips_unaffected_partitions(
    spark, tmp_path
):
    old_lines = [
        f"1,{item},1,pv,{t}"
        for item, t in [(1, DAY - 200), (2, DAY + 400), (1, 5 * DAY)]
    ]
    late_lines = [f"1,2,1,pv,{DAY - 2000}"] * 2
    (tmp_path / "in").mkdir()
    paths = make_paths(tmp_path, "store", "quarantine")
    source = add_text_file(tmp_path / "in/old", old_lines)
    stored_ranking.refresh_hot_items(spark, source, delivery="old", **paths)
    unaffected_files = {
        file for file in data_files(tmp_path / "store") if "1970-01-06" in str(file)
    }
    source = add_text_file(tmp_path / "in/late", late_lines)
    for _ in range(2):
        ranking_df = stored_ranking.refresh_hot_items(
            spark, source, delivery="late", **paths
        )

    all_events_df = lines.parse_item_lines(
        lines.read_lines(spark, str(tmp_path / "in"))
    )
    assert collect_tuples(ranking_df.drop("change")) == collect_tuples(
        items.rank_top_items(all_events_df)
    )
    assert set(collect_tuples(ranking_df, "change")) == {
        ("inserted",),
        ("updated",),
        ("unchanged",),
    }
    assert unaffected_files and unaffected_files <= data_files(tmp_path / "store")


def test_order_status_upsert_handles_replays_and_late_rows(spark, tmp_path):
    paths = make_paths(tmp_path, "output", "rejects")
    late_rows = [(2, 7, "create", 10), (3, 8, None, 9)]
    sources = {
        "a": add_parquet_file(tmp_path / "a", ORDER_EVENTS_SCHEMA, [(1, 7, "pay", 50)]),
        "b/late": add_parquet_file(tmp_path / "b", ORDER_EVENTS_SCHEMA, late_rows),
    }
    for name in ("a", "b/late", "a", "b/late"):
        status_df = order_status.upsert_order_status(
            spark, sources[name], increment=name, **paths
        )
    assert collect_tuples(status_df) == [
        (7, "pay", 50, 10, 50, 2),
        (8, None, 9, None, None, 1),
    ]
    with pytest.raises(ValueError, match="was built with buckets-256"):
        order_status.upsert_order_status(
            spark, sources["a"], increment="c", buckets=3, **paths
        )


@pytest.mark.parametrize("stop_at", ["staged", "applied"])
def test_interrupted_change_is_applied_exactly_once(
    spark, tmp_path, monkeypatch, stop_at
):
    counters = PartitionedTable(
        spark, str(tmp_path / "table"), "n bigint, part int", "part"
    )
    counters.apply("start", lambda: table(spark, counters.schema, [(0, 1), (10, 2)]))

    def increment():
        return counters.read().where("part = 1").withColumn("n", F.col("n") + 1)

    def touch_or_fail(session, path, touch=storage.touch):
        if f"_changes/{stop_at}" in path:
            raise InterruptedError
        touch(session, path)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(storage, "touch", touch_or_fail)
        counters.apply("first", increment)
    counters.apply("second", increment)
    counters.apply("first", increment)
    assert collect_tuples(counters.read()) == [(2, 1), (10, 2)]


def test_partially_created_table_must_be_recreated(spark, tmp_path):
    counters = PartitionedTable(
        spark, str(tmp_path / "table"), "n bigint, part int", "part"
    )
    df = table(spark, counters.schema, [(0, 1)])
    with pytest.raises(Exception, match="disk full"):
        counters.create(df.where(F.raise_error("disk full").isNull()))
    with pytest.raises(ValueError, match="incomplete"):
        counters.apply("more", lambda: df)
    counters.create(df)
    counters.apply("more", lambda: df.withColumn("n", F.col("n") + 1))
    counters.create(df)
    assert collect_tuples(counters.read()) == [(1, 1)]


def test_weekly_reach_updates_incrementally_from_new_and_late_events(spark, tmp_path):
    def load_batch(name, day, users):
        rows = with_seq((user, 5, 9, "pv", day * DAY) for user in users)
        source = add_parquet_file(tmp_path / name, ITEM_EVENTS_SCHEMA, rows)
        paths = make_paths(tmp_path, "store", "output")
        reach_df = audiences.weekly_reach(spark, source, delivery=name, **paths)
        return [row[2:] for row in collect_tuples(reach_df)]

    load_batch("first", 0, [1, 2])
    load_batch("second", 6, [2, 3])
    assert load_batch("third", 7, [3]) == [(2, 2), (4, 3), (3, 2)]
    assert load_batch("late", 0, [2, 4]) == [(4, 3), (6, 4), (3, 2)]


def test_failed_write_can_be_retried(spark, tmp_path):
    output = tmp_path / "output"
    with pytest.raises(Exception, match="disk full"):
        write_table(
            spark.range(1).where(F.raise_error("disk full").isNull()), str(output)
        )
    add_parquet_file(output, "id bigint", [(7,)])
    assert collect_tuples(write_table(spark.range(1), f"{output}/")) == [(0,)]
    assert list(tmp_path.iterdir()) == [output]


def test_writes_do_not_overwrite_unrelated_files(spark, tmp_path):
    notes = tmp_path / "notes.txt"
    notes.write_text("keep")
    for path in (tmp_path, notes):
        with pytest.raises(FileExistsError):
            write_table(spark.range(1), str(path))
        with pytest.raises(FileExistsError):
            write_batch(spark.range(1), str(path), 0)
    assert notes.read_text() == "keep"


def test_temporary_folder_cleanup_preserves_siblings(spark):
    sibling_dir = storage.create_work_folder(spark)
    with storage.temporary_folder(spark) as temp_dir:
        assert storage.materialize(spark.range(3), temp_dir).count() == 3
    assert not storage.exists(spark, temp_dir)
    assert storage.exists(spark, sibling_dir)


def test_intermediate_tables_are_deleted_and_result_is_kept(spark):
    intermediate_files = []

    @storage.keeps_only_result
    def double_ids(df):
        materialized_df = storage.materialize(df)
        intermediate_files.extend(materialized_df.inputFiles())
        return materialized_df.selectExpr("2 * id AS id")

    assert collect_tuples(double_ids(spark.range(2))) == [(0,), (2,)]
    assert intermediate_files and not any(
        storage.exists(spark, file) for file in intermediate_files
    )


def test_accumulating_table_compacts_batches_and_reads_earlier_state(spark, tmp_path):
    def merge(df):
        return df.agg(F.sum("id").alias("id"))

    totals = AccumulatingTable(spark, str(tmp_path / "totals"), "id bigint", merge)
    for batch_id in [*range(34), 30]:
        totals.add(
            None if batch_id % 3 else spark.range(batch_id, batch_id + 1, 1, 1),
            batch_id,
        )
    assert len(totals.unmerged().inputFiles()) == 3
    assert collect_tuples(totals.read()) == [(sum(range(0, 34, 3)),)]
    assert collect_tuples(merge(totals.unmerged(before=30))) == [
        (sum(range(0, 30, 3)),)
    ]


def test_late_event_splits_category_history_version(spark, tmp_path):
    def apply_increment(increment_id, observations, start_seq):
        rows = with_seq(
            [(1, item, category, None, t) for item, category, t in observations],
            start_seq,
        )
        source = add_parquet_file(
            tmp_path / f"in-{start_seq}", ITEM_EVENTS_SCHEMA, rows
        )
        return collect_tuples(
            update_category_history(
                spark, source, str(tmp_path / "history"), increment_id
            )
        )

    unchanged_row = (8, 1, 3, 5, None, 1)
    assert apply_increment(0, [(7, 1, 10), (7, 1, 30), (8, 3, 5)], 0) == [
        (7, 1, 1, 10, None, 2),
        unchanged_row,
    ]
    expected = [
        (7, 1, 1, 10, 10, 1),
        (7, 2, 2, 10, 30, 1),
        (7, 3, 1, 30, None, 1),
        unchanged_row,
    ]
    assert (
        apply_increment(1, [(7, 2, 10)], 10)
        == apply_increment(1, [(7, 2, 10)], 20)
        == expected
    )
    with pytest.raises(ValueError, match="increment 2 must be applied"):
        apply_increment(3, [(7, 2, 10)], 30)


def test_category_history_recomputes_only_affected_items(spark, tmp_path, monkeypatch):
    recomputed_items = []

    def category_versions_spy(observations_df):
        recomputed_items.append(
            {item for (item,) in collect_tuples(observations_df, "item_id")}
        )
        return items.category_versions(observations_df)

    monkeypatch.setattr(
        "footfall.jobs.category_history.category_versions", category_versions_spy
    )
    increments = [
        [(6, 1, 10), (7, 1, 10), (7, 2, 20), (8, 1, 10), (8, 2, 20)],
        [(6, 1, 5), (6, 1, 30), (7, 2, 30), (8, 2, 5), (9, 4, 30)],
    ]
    for increment_id, observations in enumerate(increments):
        rows = [(1, item, category, None, t) for item, category, t in observations]
        source = add_parquet_file(
            tmp_path / f"in-{increment_id}",
            ITEM_EVENTS_SCHEMA,
            with_seq(rows, 10 * increment_id),
        )
        history_df = update_category_history(
            spark, source, str(tmp_path / "history"), increment_id
        )
    assert recomputed_items == [{7, 8}, {8}]
    assert collect_tuples(history_df) == [
        (6, 1, 1, 5, None, 3),
        (7, 1, 1, 10, 20, 1),
        (7, 2, 2, 20, None, 2),
        (8, 1, 2, 5, 10, 1),
        (8, 2, 1, 10, 20, 1),
        (8, 3, 2, 20, None, 1),
        (9, 1, 4, 30, None, 1),
    ]


def test_category_change_skips_scanning_older_observations(
    spark, tmp_path, monkeypatch
):
    scanned_row_counts = []

    def lookup_spy(observations_df, *args, **kwargs):
        observations_df.collect()
        scan = (
            observations_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        )
        scanned_row_counts.append(scan.metrics().apply("numOutputRows").value())
        return lookup(observations_df, *args, **kwargs)

    monkeypatch.setattr("footfall.jobs.category_history.lookup", lookup_spy)
    increments = [[(1, t) for t in range(50)], [(1, 60), (2, 70), (2, 90)], [(3, 80)]]
    with session_settings(spark, {"spark.sql.parquet.outputTimestampType": "INT96"}):
        for increment_id, observations in enumerate(increments):
            rows = with_seq(
                [(1, 7, category, None, t) for category, t in observations],
                100 * increment_id,
            )
            source = add_parquet_file(
                tmp_path / f"in-{increment_id}", ITEM_EVENTS_SCHEMA, rows
            )
            history_df = update_category_history(
                spark, source, str(tmp_path / "history"), increment_id
            )
    assert collect_tuples(history_df) == [
        (7, 1, 1, 0, 70, 51),
        (7, 2, 2, 70, 80, 1),
        (7, 3, 3, 80, 90, 1),
        (7, 4, 2, 90, None, 1),
    ]
    assert scanned_row_counts == [3, 4]


def test_category_history_handles_nulls_duplicates_and_out_of_order_events(
    spark, tmp_path, any_size
):
    rng, valid_rows = random.Random(1), []
    for increment_id, size in enumerate([150, 0, 150, 150, 150]):
        rows = []
        for seq in range(1000 * increment_id, 1000 * increment_id + size):
            item = rng.choice([None, *range(40)])
            category = rng.choice([None, 1, 1, 1, 2])
            t = rng.choices(
                [None, 0, 8 * increment_id + rng.randrange(12)], [1, 1, 30]
            )[0]
            rows += [(seq, None, item, category, None, t)] * rng.choice([1, 1, 2])
        valid_rows += [
            (i, t, seq, c) for seq, _, i, c, _, t in rows if None not in (i, c, t)
        ]
        source = add_parquet_file(
            tmp_path / f"in-{increment_id}", ITEM_EVENTS_SCHEMA, rows
        )
        history_df = update_category_history(
            spark, source, str(tmp_path / "history"), increment_id
        )

    expected = []
    for item, item_rows in groupby(sorted(valid_rows), lambda row: row[0]):
        runs = [
            (c, [row[1] for row in run])
            for c, run in groupby(item_rows, lambda row: row[3])
        ]
        ends = [times[0] for _, times in runs[1:]] + [None]
        for version, ((category, times), end) in enumerate(
            zip(runs, ends, strict=True), 1
        ):
            expected.append((item, version, category, times[0], end, len(times)))
    assert collect_tuples(history_df) == expected


def test_very_large_archive_uses_larger_increments(spark, monkeypatch):
    monkeypatch.setattr(
        replay, "_MAX_ROWS_PER_TASK", 1 / spark.sparkContext.defaultParallelism
    )
    df = spark.range(240).toDF("seq")
    increments = replay.plan_increments(df)
    assert increments.count == 12
    assert collect_tuples(df.select(increments.number.alias("n")).distinct()) == [
        (n,) for n in range(12)
    ]
