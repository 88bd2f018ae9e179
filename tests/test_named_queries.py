"""Tests for every named query on dirty data. Queries with reference SQL must match DuckDB."""

import shutil
from concurrent.futures import ThreadPoolExecutor

import pyarrow.compute as pc
import pytest

from footfall.plans.catalog import QUERIES
from tests.comparison import assert_matches_sql
from tests.odd_rows import build_empty_warehouse, build_edge_case_warehouse


@pytest.fixture(scope="module")
def warehouse(tmp_path_factory, data_dir):
    """Build a warehouse from the smallest sample dataset, with edge-case rows in every feed."""
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    build_edge_case_warehouse(warehouse_dir)
    for feed_dir in warehouse_dir.iterdir():
        shutil.copyfile(
            f"{data_dir}/sf0.001/{feed_dir.name}", feed_dir / "sample.parquet"
        )
    return str(warehouse_dir)


@pytest.fixture(scope="module")
def results(request, spark, warehouse):
    """Submit the selected queries to a thread pool, as a single query leaves most cores idle."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    ]

    def run_query(name):
        return QUERIES[name].run(spark, warehouse).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name, query in QUERIES.items() if query.sql])
def test_query_matches_reference_sql(results, warehouse, name):
    assert assert_matches_sql(results[name].result(), QUERIES[name].sql, warehouse) > 0


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if not query.sql]
)
def test_estimates_and_scores_have_no_nulls_on_dirty_data(results, name):
    result_pdf = results[name].result().to_pandas()
    assert len(result_pdf) > 0
    assert result_pdf.notna().all(axis=None)


@pytest.mark.parametrize("name", ["stream_early_hot_items"])
def test_final_revision_per_window_matches_reference_ranking(results, warehouse, name):
    revisions = results[name].result()
    is_final = ~pc.field("is_open") | (
        pc.field("revision") == pc.max(revisions["revision"])
    )
    final_ranking = revisions.filter(is_final).drop_columns(
        ["revision", "as_of", "is_open"]
    )
    assert (
        assert_matches_sql(final_ranking, QUERIES["hot_items_kafka"].sql, warehouse) > 0
    )


@pytest.mark.parametrize(
    "name",
    [
        "ingest_behavior_csv",
        "login_rule_sweep",
        "frequent_browse_paths",
        "stream_login_bursts",
    ],
)
def test_query_handles_empty_feeds(spark, tmp_path, name):
    empty_warehouse = build_empty_warehouse(tmp_path)
    query = QUERIES[name]
    assert_matches_sql(query.run(spark, empty_warehouse), query.sql, empty_warehouse)
