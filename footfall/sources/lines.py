"""I/O and parsing for the two text feeds: item event files and web server access logs."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.time import event_timestamp
from footfall.sources.files import file_stream_reader

NUMBERED_LINES_SCHEMA = "seq bigint, raw_line string"
ITEM_COLUMNS = ("user_id", "item_id", "category_id", "behavior", "ts")
REQUEST_COLUMNS = ("ip", "user_id", "ts", "method", "url")

_BYTE_ORDER_MARK = "\ufeff"
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# dd/MM/yyyy:HH:mm:ss in the years 1970 to 2099.
_LOG_TIME_PATTERN = r"^\d\d/\d\d/(19[7-9]\d|20\d\d):([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under ``path``, one ``raw_line`` per line."""
    return spark.read.text(path, recursiveFileLookup=True).toDF("raw_line")


def write_lines(lines: DataFrame, path: str) -> None:
    """Write ``raw_line`` values to new text files that round-trip through :func:`read_lines`."""
    # Readers strip a byte order mark (BOM) at the start of a file, so a first line's BOM is doubled.
    is_first_row = (
        F.monotonically_increasing_id() == F.spark_partition_id().cast("bigint") * 2**33
    )
    needs_bom = is_first_row & F.col("raw_line").startswith(_BYTE_ORDER_MARK)
    prefix = F.when(needs_bom, _BYTE_ORDER_MARK).otherwise("")
    lines.select(F.concat(prefix, "raw_line")).write.text(path)


def stream_lines(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream text files as they arrive under ``path``, at most ``max_files`` per batch."""
    return file_stream_reader(spark, max_files).text(path).toDF("raw_line")


def _evaluate_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns through a single-row generator so each expression is evaluated once.

    With a plain projection the optimizer inlines each expression into every downstream filter that
    references it, and a line would be split and regex-matched a dozen times.
    """
    struct_col = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    return df.select("*", F.inline(F.array(struct_col)))


def _parse_integer(text: Column, sql_type: str) -> Column:
    # A cast alone would accept whitespace-padded numbers.
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(sql_type))


def parse_item_lines(
    lines: DataFrame, clean: Callable[[Column], Column] = lambda field: field
) -> DataFrame:
    """Parse each ``raw_line`` of the form ``user,item,category,behavior,epoch seconds``.

    Lines are split on every comma and extra fields are ignored. Fields are never unquoted, and are
    trimmed only if ``clean`` does so. Reject reasons are ``blank``, ``too_short``, ``bad_id`` and
    ``bad_time``, in order of precedence.
    """
    split_df = _evaluate_once(lines, {"_fields": F.split("raw_line", ",")})
    user, item, category, behavior, event_time = (
        clean(F.get("_fields", i)) for i in range(5)
    )
    parsed_df = _evaluate_once(
        split_df,
        {
            "user_id": _parse_integer(user, "bigint"),
            "item_id": _parse_integer(item, "bigint"),
            "category_id": _parse_integer(category, "int"),
            "behavior": behavior,
            "ts": event_timestamp(_parse_integer(event_time, "bigint")),
        },
    )
    reason = (
        F.when(F.col("raw_line") == "", "blank")
        .when(F.size("_fields") < 5, "too_short")
        .when(
            F.isnull("user_id") | F.isnull("item_id") | F.isnull("category_id"),
            "bad_id",
        )
        .when(F.isnull("ts"), "bad_time")
    )
    return parsed_df.withColumn("reject_reason", reason).drop("_fields")


def _parse_log_time(text: Column, timezone: str) -> Column:
    day, month, year, hour, minute, second = (
        text.substr(start, length).cast("int")
        for start, length in ((1, 2), (4, 2), (7, 4), (12, 2), (15, 2), (18, 2))
    )
    ts = F.try_make_timestamp(year, month, day, hour, minute, second, F.lit(timezone))
    return F.when(text.rlike(_LOG_TIME_PATTERN), ts)


def parse_access_log(lines: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Parse each ``raw_line`` of the form ``address user - dd/MM/yyyy:HH:mm:ss offset method url``.

    Lines are split on every single space and extra tokens are ignored. Timestamps are interpreted
    in ``timezone``, regardless of the line's offset. Reject reasons are ``blank``, ``too_short``,
    ``bad_time`` and ``empty_url``, in order of precedence.
    """
    if timezone != "UTC":
        # Fail fast on an invalid time zone, which would otherwise reject every line as bad_time.
        lines.sparkSession.range(1).select(
            F.from_utc_timestamp(F.now(), timezone)
        ).first()
    split_df = _evaluate_once(lines, {"_tokens": F.split("raw_line", " ")})
    parsed_df = _evaluate_once(
        split_df,
        {
            "ip": F.get("_tokens", 0),
            "user_id": F.get("_tokens", 1),
            "ts": _parse_log_time(F.get("_tokens", 3), timezone),
            "method": F.get("_tokens", 5),
            "url": F.get("_tokens", 6),
        },
    )
    reason = (
        F.when(F.col("raw_line") == "", "blank")
        .when(F.size("_tokens") < 7, "too_short")
        .when(F.isnull("ts"), "bad_time")
        .when(F.col("url") == "", "empty_url")
    )
    return parsed_df.withColumn("reject_reason", reason).drop("_tokens")
