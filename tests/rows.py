"""Helpers for building small test inputs and collecting results. All times are epoch seconds."""

import uuid
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.sources.records import filter_valid_events

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("s", "UTC"),
}


def arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    fields = [column.split() for column in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in fields]
    )
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def with_seq(rows: Iterable[Sequence], start: int = 0) -> list[tuple]:
    """Prepend a sequence number (``seq``) to each row."""
    return [(seq, *row) for seq, row in enumerate(rows, start)]


def events(spark: SparkSession, columns: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build valid events from rows of ``columns`` plus an event time. ``seq`` is the row index."""
    return filter_valid_events(
        table(spark, f"seq bigint, {columns}, event_time bigint", with_seq(rows))
    )


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as sorted tuples with nulls first."""
    dtypes = dict(df.dtypes)
    projection = (
        F.unix_seconds(c) if dtypes[c] == "timestamp" else c for c in columns or dtypes
    )
    rows = map(tuple, df.select(*projection).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def log_line(
    second: int, url: str = "/", ip: str = "192.0.2.1", method: str = "GET"
) -> str:
    return f"{ip} - - {datetime.fromtimestamp(second, UTC):%d/%m/%Y:%H:%M:%S} +0000 {method} {url}"


def add_text_file(directory: Path, lines: Iterable[str]) -> str:
    """Write ``lines`` to a new text file in ``directory``."""
    directory.mkdir(exist_ok=True)
    (directory / f"{uuid.uuid4()}.txt").write_text(
        "".join(f"{line}\n" for line in lines), "utf-8"
    )
    return str(directory)


def add_parquet_file(directory: Path, schema: str, rows: Iterable[Sequence]) -> str:
    """Write ``rows`` to a new Parquet file in ``directory``."""
    directory.mkdir(exist_ok=True)
    pq.write_table(arrow_table(schema, rows), directory / f"{uuid.uuid4()}.parquet")
    return str(directory)


def make_paths(directory: Path, *names: str) -> dict[str, str]:
    return {name: str(directory / name) for name in names}


def read_text_output(directory: Path) -> str:
    """Concatenate the text part files that Spark wrote under ``directory``, sorted by path."""
    return "".join(
        file.read_text("utf-8") for file in sorted(directory.rglob("part-*"))
    )
