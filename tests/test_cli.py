"""Tests for the command-line interface."""

import pytest

from footfall import cli
from footfall.plans.catalog import QUERIES
from footfall.sources.records import ORDER_EVENTS_SCHEMA
from footfall.sources.topic import kafka_options
from tests.rows import add_text_file, add_parquet_file, collect_tuples


def run(spark, command, base_dir=None, *path_options):
    args = [*command.split(), *(f"--{name}={base_dir / name}" for name in path_options)]
    cli.run_command(spark, vars(cli.build_parser().parse_args(args)))


def test_every_command_prints_help(capsys):
    parser = cli.build_parser()
    for name in cli.COMMANDS:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([name, "--help"])
        assert exc_info.value.code == 0
        assert name in capsys.readouterr().out


def test_lists_queries_and_rejects_unknown_names(capsys):
    cli.main(["queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    with pytest.raises(SystemExit):
        cli.main(["query", "--name", "nonsense", "--warehouse", "anywhere"])


def test_batch_job_applies_cli_options(spark, tmp_path):
    add_text_file(tmp_path / "source", ["1,7,1,pv,5", "1,8,1,pv,6", "1,8,1,pv,7"])
    command = "hot-items --size 20 --slide 10 --top 1"
    run(spark, command, tmp_path, "source", "output", "quarantine")
    assert collect_tuples(spark.read.parquet(str(tmp_path / "output"))) == [
        (10, 1, 8, 2),
        (20, 1, 8, 2),
    ]


def test_streaming_job_runs_until_finished(spark, tmp_path):
    add_parquet_file(
        tmp_path / "source",
        ORDER_EVENTS_SCHEMA,
        [(1, 7, "create", 0), (2, 7, "pay", 60)],
    )
    command = "live-order-outcomes --deadline 60 --until finished"
    run(spark, command, tmp_path, "source", "output", "checkpoint")
    assert collect_tuples(spark.read.parquet(str(tmp_path / "output")), "status") == [
        ("Request-timed-out",)
    ]


def test_query_prints_results_to_console(spark, data_dir, capsys):
    run(spark, f"query --name login_failure_totals --warehouse {data_dir}/sf0.001")
    assert "failure_count" in capsys.readouterr().out


def test_client_properties_map_to_kafka_options():
    command = "publish-lines --source a --destination kafka://broker:9092"
    properties = "--properties group.id=shop sasl.jaas.config=a=b --properties acks=all"
    options = cli.build_parser().parse_args(f"{command} {properties}".split())
    assert kafka_options(options.destination, options.properties) == {
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.group.id": "shop",
        "kafka.sasl.jaas.config": "a=b",
        "kafka.acks": "all",
    }
    assert kafka_options("a/folder", options.properties) == {}
