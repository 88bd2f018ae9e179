"""Query plan properties that matter at scale: data skew, pushdown and operator placement."""

import re

import pytest
from pyspark.sql import functions as F

from footfall.analytics import logins
from footfall.functions.time import SlidingWindow
from footfall.operators import graphs, ranking
from footfall.operators.skew import MIN_HOT_ROWS_CONF, find_hot_keys, lookup
from footfall.operators.timeline import Timeline, total
from footfall.plans.catalog import QUERIES
from footfall.session import session_settings
from tests.comparison import assert_matches_sql
from tests.odd_rows import build_edge_case_warehouse

ROWS = 300_000


@pytest.fixture
def flooded(spark):
    """Skewed events: a third of the rows share one key and one timestamp."""
    settings = {
        MIN_HOT_ROWS_CONF: 2000,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(spark, settings):
        key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
        yield spark.range(ROWS).select(
            F.col("id").alias("seq"),
            key.alias("key"),
            F.timestamp_seconds(key).alias("ts"),
        )


def max_partition_share(df, computed_col):
    partition_counts = df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("n"), F.max(computed_col)
    )
    return max(row.n for row in partition_counts.collect()) / ROWS


def explain_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_find_hot_keys_returns_only_the_skewed_key(flooded):
    assert list(find_hot_keys(flooded, ["key"]).sizes.values()) == [
        pytest.approx(ROWS / 3, 0.1)
    ]


def test_timeline_distributes_hot_key_across_partitions(flooded):
    result_df = Timeline.of(flooded, ["key"]).before(place=total(F.lit(1))).rows
    assert max_partition_share(result_df, "place") < 0.1


def test_lookup_distributes_hot_key_across_partitions(spark, flooded):
    lookup_df = spark.range(ROWS).selectExpr("id AS key", "-id AS name")
    assert max_partition_share(lookup(flooded, lookup_df, ["key"]), "name") < 0.1


@pytest.mark.parametrize(
    "name",
    [
        "hot_item_streaks",
        "hot_pages",
        "followed_by_within",
        "login_rule_sweep",
        "traffic_rollup",
    ],
)
def test_plan_avoids_python_udfs_cross_joins_and_single_partition(
    spark, data_dir, capsys, name
):
    plan = explain_plan(QUERIES[name].run(spark, f"{data_dir}/sf0.001"), capsys)
    for forbidden in ("Python", "NestedLoop", "Cartesian", "SinglePartition"):
        assert forbidden not in plan


def test_ranking_pushes_down_filters_projection_and_limit(spark, data_dir, capsys):
    plan = explain_plan(
        QUERIES["trending_items"].run(spark, f"{data_dir}/sf0.001"), capsys
    )
    assert "EqualTo(behavior,pv)" in plan
    assert "LessThanOrEqual(event_time,4102444799)" in plan
    assert (
        "ReadSchema: struct<item_id:bigint,behavior:string,event_time:bigint>" in plan
    )
    assert "row_number(), 3, Partial" in plan


def test_each_line_is_split_only_once(spark, data_dir, capsys):
    plan = explain_plan(
        QUERIES["url_window_counts"].run(spark, f"{data_dir}/sf0.001"), capsys
    )
    assert plan.count("split(") == 1


@pytest.mark.parametrize(
    "name", ["conversion_funnel", "shopper_sessions", "success_after_failures"]
)
def test_chained_timelines_scan_their_source_once(
    spark, tmp_path, as_if_huge, monkeypatch, name
):
    monkeypatch.setattr(logins, "materialize", lambda df: df)
    warehouse = build_edge_case_warehouse(tmp_path)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        result_df = QUERIES[name].run(spark, warehouse)
        plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "_slice" in plan
    assert 1 <= len(re.findall(r"_events\.parquet", plan)) <= 2
    assert assert_matches_sql(result_df, QUERIES[name].sql, warehouse) > 0


@pytest.mark.parametrize(
    "name",
    [
        "attribute_anonymous_requests",
        "event_disorder_profile",
        "login_alerts_throttled",
        "unmatched_payments",
    ],
)
def test_timeline_queries_match_sql_with_hot_keys(spark, tmp_path, as_if_huge, name):
    warehouse = build_edge_case_warehouse(tmp_path)
    query = QUERIES[name]
    assert assert_matches_sql(query.run(spark, warehouse), query.sql, warehouse) > 0


def test_edges_are_joined_with_the_frontier_only(spark, monkeypatch):
    frontiers = []

    def spy_lookup(df, lookup_df, *args, hot=None, **kwargs):
        if hot is not None:
            frontiers.append(sorted(row.source for row in lookup_df.collect()))
        return lookup(df, lookup_df, *args, hot=hot, **kwargs)

    monkeypatch.setattr(graphs, "lookup", spy_lookup)
    edges_df = spark.range(7).selectExpr(
        "id AS source", "explode(array(id + 1, id + 2)) AS target"
    )
    graphs.compute_hop_distances(spark.range(1).toDF("node"), edges_df)
    assert frontiers == [[0], [1, 2], [3, 4], [5, 6], [7, 8]]


def test_high_fanout_graph_is_not_broadcast_in_every_iteration(spark, monkeypatch):
    broadcast_row_counts = []

    def spy_broadcast(df, original_broadcast=F.broadcast):
        broadcast_row_counts.append(df.count())
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", spy_broadcast)
    star_edges_df = spark.range(1, 10_001).selectExpr("0L AS source", "id AS target")
    depths_df = graphs.compute_hop_distances(spark.range(1).toDF("node"), star_edges_df)
    assert dict(depths_df.groupBy("depth").count().collect()) == {0: 1, 1: 10_000}
    assert broadcast_row_counts == [1]


def test_top_n_prunes_non_candidate_keys_before_per_slide_aggregation(
    spark, monkeypatch
):
    group_counts = []

    def spy_per_slide(*args, original_per_slide=ranking.per_slide, **kwargs):
        slides_df = original_per_slide(*args, **kwargs)
        group_counts.append(slides_df.count())
        return slides_df

    monkeypatch.setattr(ranking, "per_slide", spy_per_slide)
    views_df = spark.range(20_000).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "timestamp_seconds(id DIV 10) AS ts"
    )
    top_keys_df = ranking.top_n_per_window(views_df, "key", SlidingWindow(100, 1), 1)
    assert dict(top_keys_df.groupBy("key").count().collect()) == {0: 2099}
    assert sum(group_counts) < 10_000


def test_large_timeline_is_sorted_across_more_partitions(spark, flooded, monkeypatch):
    monkeypatch.setattr(
        "footfall.operators.skew._ROWS_PER_SORT", ROWS // 40, raising=False
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        result_df = Timeline.of(flooded, []).before(place=total(F.lit(1))).rows
        assert max_partition_share(result_df, "place") < 0.15
        assert result_df.agg(F.count_distinct("place"), F.max("place")).first() == (
            ROWS,
            ROWS - 1,
        )
