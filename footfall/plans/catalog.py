"""Registry of named queries, used by the CLI and the tests."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from footfall.plans import feeds, items, logins, models, orders, shoppers, web


class NamedQuery(NamedTuple):
    """A query function and its optional DuckDB reference SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


QUERIES = {
    name: NamedQuery(function, getattr(module, f"{name.upper()}_SQL", None))
    for module in (feeds, items, shoppers, web, logins, orders, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
