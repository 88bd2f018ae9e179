"""Command-line interface. Each job function is a subcommand, with its parameters as options."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from footfall import storage
from footfall.jobs import (
    alerts,
    archive,
    audiences,
    category_history,
    ingest,
    learning,
    order_status,
    rankings,
    stored_ranking,
)
from footfall.plans.catalog import QUERIES
from footfall.session import build_session
from footfall.sinks.tables import write_table
from footfall.streaming import alerts as live_alerts
from footfall.streaming import feeds as live_feeds
from footfall.streaming import items as live_items
from footfall.streaming import rankings as live_rankings
from footfall.streaming import web as live_web
from footfall.streaming.console import watch
from footfall.streaming.event_time import send_heartbeat
from footfall.streaming.job import StreamingJob
from footfall.streaming.notices import order_notices


def run_query(
    spark: SparkSession,
    name: str,
    warehouse: str,
    output: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Run a named query on a warehouse folder, and write the result if an output is given."""
    result = QUERIES[name].run(spark, warehouse)
    return write_table(result, output, file_format=file_format) if output else result


COMMANDS: dict[str, Callable] = {
    "query": run_query,
    "hot-items": rankings.hot_items,
    "hot-items-report": rankings.hot_items_report,
    "hot-urls": rankings.hot_urls,
    "hot-urls-report": rankings.hot_urls_report,
    "hot-ips": rankings.hot_ips,
    "login-burst-alerts": alerts.login_burst_alerts,
    "login-consecutive-alerts": alerts.login_consecutive_alerts,
    "order-outcomes": alerts.order_outcomes,
    "ingest-item-files": ingest.ingest_item_files,
    "ingest-access-log": ingest.ingest_access_log,
    "load-logins": ingest.load_logins,
    "validate-lines": ingest.validate_lines,
    "publish-lines": ingest.publish_lines,
    "create-event-archive": archive.create_event_archive,
    "merge-item-files": archive.merge_item_files,
    "merge-topic": archive.merge_topic,
    "store-hot-items": stored_ranking.store_hot_items,
    "refresh-hot-items": stored_ranking.refresh_hot_items,
    "upsert-order-status": order_status.upsert_order_status,
    "update-category-history": category_history.update_category_history,
    "weekly-reach": audiences.weekly_reach,
    "train-takeover-model": learning.train_takeover_model,
    "score-takeovers": learning.score_takeovers,
    "train-propensity-model": learning.train_propensity_model,
    "score-propensity": learning.score_propensity,
    "recommend-items": learning.recommend_items,
    "segment-shoppers": learning.segment_shoppers,
    "forecast-category-views": learning.forecast_category_views,
    "live-hot-items": live_rankings.hot_items,
    "live-hot-items-from-topic": live_rankings.hot_items_from_topic,
    "live-early-hot-items": live_items.early_hot_items,
    "live-hot-requests": live_rankings.hot_requests,
    "live-audited-hot-urls": live_web.audited_hot_urls,
    "live-login-burst-alerts": live_alerts.login_burst_alerts,
    "live-login-consecutive-alerts": live_alerts.login_consecutive_alerts,
    "live-risky-purchases": live_alerts.risky_purchases,
    "live-order-outcomes": live_alerts.order_outcomes,
    "live-route-order-outcomes": live_alerts.route_order_outcomes,
    "live-order-notices": order_notices,
    "live-category-counts": live_items.category_counts,
    "live-item-totals": live_items.item_totals,
    "read-item-totals": live_items.read_item_totals,
    "live-view-flood-blocklist": live_items.view_flood_blocklist,
    "live-visits": live_web.visits,
    "live-ingest-topic": live_feeds.ingest_topic,
    "live-topic-health": live_feeds.topic_health,
    "live-load-orders": live_feeds.load_orders,
    "live-deduplicate-item-events": live_feeds.deduplicate_item_events,
    "heartbeat": send_heartbeat,
    "watch": watch,
}

_OPTION_HELP = {
    "source": "input folder, or kafka://host:port for a topic",
    "output": "folder for the result",
    "quarantine": "folder for malformed input, and in a live job also for late input",
    "rejects": "folder for records without a key or a time, and in a live job also late ones",
    "checkpoint": "folder in which a live job keeps its progress",
    "warehouse": "folder that holds each feed as <name>.parquet",
    "name": "a query that the command 'queries' lists",
    "file_format": "parquet, orc or json",
    "by": "url or ip",
    "reports": "folder to also write the ranking to as text",
    "strict": "fail if any line is malformed",
    "horizon": "seconds from a failed login to the flush that it sets",
    "threshold": "fewest failed logins that raise an alert",
    "within": "two failed logins must be less than this many seconds apart",
    "delivery": "name under which this input is applied only once",
    "increment": "name under which this input is applied only once",
    "number": "place of this increment in the series, from 0",
    "buckets": "number of folders that the table is spread over",
    "size": "length of a window in seconds",
    "slide": "seconds from one window to the next",
    "top": "how many places to rank",
    "zone": "time zone, such as Europe/Berlin",
    "lateness": "seconds that an event may lag behind the newest one",
    "deadline": "seconds within which an order must be paid",
    "cadence": "seconds of event time from one set of verdicts to the next",
    "starting": "earliest or latest",
    "properties": "Kafka client properties, such as group.id=shop security.protocol=SSL",
    "cutoff": "first UTC date that is not learned from, as yyyy-mm-dd",
    "max_files": "most files to take in one batch",
    "max_per_batch": "most records (Kafka) or files (folder) to take in one batch",
}


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]


class _StoreMappingAction(argparse.Action):
    """Collect an option's ``name=value`` arguments into a dict."""

    def __call__(self, parser, namespace, values, option_string=None) -> None:
        if not all("=" in value for value in values):
            parser.error(f"{option_string} takes values of the form name=value")
        mapping = dict(value.split("=", 1) for value in values)
        setattr(namespace, self.dest, (getattr(namespace, self.dest) or {}) | mapping)


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    help_text = _OPTION_HELP.get(parameter.name, "")
    param_type, *_ = get_args(parameter.annotation) or (parameter.annotation,)
    converter = date.fromisoformat if param_type is date else param_type
    if param_type is bool:
        subparser.add_argument(flag, action="store_true", help=help_text)
    elif get_origin(param_type) is Mapping:
        subparser.add_argument(
            flag, nargs="+", action=_StoreMappingAction, help=help_text
        )
    elif parameter.default is parameter.empty:
        subparser.add_argument(flag, type=converter, required=True, help=help_text)
    else:
        help_text = f"{help_text} (default: {parameter.default})"
        subparser.add_argument(
            flag, type=converter, default=parameter.default, help=help_text
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser from the signatures and docstrings of the command functions."""
    parser = argparse.ArgumentParser(
        "footfall", description="Event-time analytics for a web shop."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("queries", help="List the named queries.")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(function), description=function.__doc__
        )
        signature = inspect.signature(function)
        for parameter in list(signature.parameters.values())[1:]:
            _add_option(subparser, parameter)
        if signature.return_annotation is not None:
            default_rows = 20 if function is run_query else 0
            subparser.add_argument(
                "--show", type=int, default=default_rows, help="result rows to print"
            )
        if signature.return_annotation is StreamingJob:
            subparser.add_argument(
                "--until",
                choices=("stopped", "caught-up", "finished"),
                default="stopped",
                help="keep running, stop after the present input, or also close all that is open",
            )
            subparser.add_argument(
                "--interval", type=int, default=5, help="seconds between batches"
            )
    return parser


def run_command(spark: SparkSession, options: dict) -> None:
    """Run the command specified in the parsed ``options``."""
    until, interval, show = (
        options.pop(name, None) for name in ("until", "interval", "show")
    )
    result = COMMANDS[options.pop("command")](spark, **options)
    if until == "stopped":
        result.run(interval)
    elif until == "caught-up":
        result.catch_up()
    elif until == "finished":
        result.finish()
    if show:
        (result.results() if until else result).show(show, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the command and clean up its intermediate tables."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    if options["command"] == "queries":
        for name, query in QUERIES.items():
            print(f"{name:30}{_get_docstring_summary(query.run)}")
        return
    if options["command"] == "query" and options["name"] not in QUERIES:
        parser.error(
            f"no query is named {options['name']}; the command 'queries' lists them"
        )
    spark = build_session(f"footfall {options['command']}")
    try:
        run_command(spark, options)
    except (FileExistsError, ValueError) as error:
        parser.exit(1, f"footfall: {error}\n")
    except KeyboardInterrupt:
        parser.exit(130)
    finally:
        storage.remove_work_folders(spark)
