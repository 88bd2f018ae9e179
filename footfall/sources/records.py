"""Readers and parsers for the Parquet feeds: item events, logins, order events and account reviews.

``seq`` is a row's unique sequence number in its feed's arrival order and breaks ties between equal
timestamps. ``event_time`` is in Unix epoch seconds.
"""

from collections.abc import Sequence
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.functions.events import all_not_null
from footfall.functions.time import MAX_EPOCH_SECONDS, event_timestamp
from footfall.sources.files import file_stream_reader
from footfall.sources.validation import InvalidInput

ITEM_EVENTS_SCHEMA = (
    "seq bigint, user_id bigint, item_id bigint, category_id int, behavior string, "
    "event_time bigint"
)
LOGIN_EVENTS_SCHEMA = (
    "seq bigint, user_id bigint, ip string, status string, event_time bigint"
)
ORDER_EVENTS_SCHEMA = (
    "seq bigint, order_id bigint, event_type string, event_time bigint"
)
ACCOUNT_REVIEWS_SCHEMA = (
    "review_id bigint, user_id bigint, login_date date, taken_over boolean"
)

FILE_METADATA_COLUMN = "file_notice"


def _require_types(df: DataFrame, schema: str, path: str) -> None:
    actual = dict(df.dtypes)
    expected = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    mismatches = [
        f"{name} should be {sql_type} but is {actual.get(name, 'missing')}"
        for name, sql_type in expected.items()
        if actual.get(name) != sql_type
    ]
    if mismatches:
        raise InvalidInput(f"{path}: {'; '.join(mismatches)}")


def _read_with_type_check(
    spark: SparkSession, paths: Sequence[str], schema: str
) -> DataFrame:
    """Read Parquet files and validate column types by merging their footers on the executors."""
    try:
        df = spark.read.parquet(*paths, mergeSchema=True)
    except (PySparkException, Py4JJavaError) as exc:
        if "CANNOT_MERGE_SCHEMAS" not in str(exc):
            raise
        raise InvalidInput(
            f"{paths[0]}: the files differ in the type of a column"
        ) from exc
    _require_types(df, schema, paths[0])
    return df.select(*StructType.fromDDL(schema).names)


def _file_metadata(columns: Sequence[str], schema: str) -> Column:
    """Return a metadata column that is populated only on the first row of each file.

    A file can only be missing a column if that row contains a null.
    """
    metadata = F.struct(
        F.col("_metadata.file_path").alias("path"),
        F.lit(schema).alias("schema"),
        all_not_null(*columns).alias("complete"),
    )
    return F.when(F.col("_metadata.row_index") == 0, metadata).alias(
        FILE_METADATA_COLUMN
    )


def _require_columns(spark: SparkSession, uri: str, schema: str) -> None:
    _require_types(spark.read.parquet(unquote(uri)), schema, unquote(uri))


def validate_file_schemas(spark: SparkSession, file_metadata: Sequence[Row]) -> None:
    """Validate the files in these ``FILE_METADATA_COLUMN`` values against their declared schemas."""
    for schema in {entry.schema for entry in file_metadata}:
        paths = [
            unquote(entry.path) for entry in file_metadata if entry.schema == schema
        ]
        _read_with_type_check(spark, paths, schema)
    for entry in file_metadata:
        if not entry.complete:
            _require_columns(spark, entry.path, entry.schema)


def read_records(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the columns in ``schema``, raising if any file has a missing column or a type mismatch.

    By default Spark reads a missing column as nulls, and the job would reject or skip every row of
    that file. Each file with an all-null column is therefore validated individually.
    """
    df = _read_with_type_check(spark, [path], schema)
    if len(df.inputFiles()) > 1:
        min_non_null_count = F.least(F.count("*"), *map(F.count, df.columns)).alias(
            "values"
        )
        file_stats = df.groupBy(F.col("_metadata.file_path").alias("path")).agg(
            min_non_null_count
        )
        for row in file_stats.where("values = 0").toLocalIterator():
            _require_columns(spark, row.path, schema)
    return df


def stream_records(
    spark: SparkSession, path: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive under ``path``, at most ``max_files`` per batch.

    The first row of every file has ``FILE_METADATA_COLUMN`` set, for :func:`validate_file_schemas`.
    If files already exist, one of them is validated immediately.
    """
    existing_df = spark.read.schema(schema).parquet(path, recursiveFileLookup=True)
    for sample_file in existing_df.inputFiles()[:1]:
        _require_columns(spark, sample_file, schema)
    stream = file_stream_reader(spark, max_files).schema(schema).parquet(path)
    return stream.select("*", _file_metadata(stream.columns, schema))


def filter_valid_events(records: DataFrame, *keys: str) -> DataFrame:
    """Keep records with non-null ``keys`` and an in-range ``event_time``, converted to ``ts``."""
    valid_df = records.where(
        all_not_null(*keys) & F.col("event_time").between(0, MAX_EPOCH_SECONDS)
    )
    return valid_df.withColumn("ts", F.timestamp_seconds("event_time")).drop(
        "event_time"
    )


def read_item_events(spark: SparkSession, path: str) -> DataFrame:
    """Read the typed item events with a valid event time. Other fields may be null."""
    return filter_valid_events(read_records(spark, path, ITEM_EVENTS_SCHEMA))


def _validate(records: DataFrame, *reject_reasons: Column) -> DataFrame:
    ts = event_timestamp(F.col("event_time"))
    reason = F.coalesce(*reject_reasons, F.when(ts.isNull(), "bad_time"))
    return records.withColumns({"ts": ts, "reject_reason": reason}).drop("event_time")


def parse_item_events(records: DataFrame) -> DataFrame:
    """Add ``ts`` and flag invalid item events as ``bad_time``."""
    return _validate(records)


def parse_logins(records: DataFrame) -> DataFrame:
    """Add ``ts`` and flag invalid login attempts as ``no_user`` or ``bad_time``."""
    return _validate(records, F.when(F.isnull("user_id"), "no_user"))


def parse_orders(records: DataFrame) -> DataFrame:
    """Add ``ts`` and flag invalid order events as ``no_order`` or ``bad_time``."""
    return _validate(records, F.when(F.isnull("order_id"), "no_order"))
