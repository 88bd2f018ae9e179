"""Readers and a parser for the item event topic.

A topic is backed by either a Kafka cluster, given as ``kafka://host:port[,host:port]``, or a folder
of Parquet records. Kafka requires Spark's ``spark-sql-kafka-0-10`` package on the classpath. Client
``properties``, such as ``group.id`` or ``security.protocol``, are passed through to Kafka.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import storage
from footfall.sources.files import file_stream_reader
from footfall.sources.lines import parse_item_lines

DEFAULT_TOPIC = "hotitems"
POSITION_COLUMNS = ("partition_no", "record_offset")
RECORD_COLUMNS = (*POSITION_COLUMNS, "record_key", "record_value", "append_ts")
TOPIC_RECORDS_SCHEMA = (
    "partition_no int, record_offset bigint, record_key binary, record_value binary, "
    "append_ts timestamp"
)
# A folder may hold several topics. Records with a null topic belong to whichever topic is read.
FOLDER_RECORDS_SCHEMA = f"topic string, {TOPIC_RECORDS_SCHEMA}"

_KAFKA_SCHEME = "kafka://"
_TRIM_CHARS = "".join(chr(code) for code in range(0x21))


def kafka_options(
    location: str, properties: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Return the connector options for a ``kafka://`` location, or an empty dict for a folder."""
    if not location.startswith(_KAFKA_SCHEME):
        return {}
    config = {
        **(properties or {}),
        "bootstrap.servers": location.removeprefix(_KAFKA_SCHEME),
    }
    return {f"kafka.{name}": value for name, value in config.items()}


def from_kafka_columns(messages: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to this library's column names."""
    return messages.select("partition", "offset", "key", "value", "timestamp").toDF(
        *RECORD_COLUMNS
    )


def _filter_by_topic(records: DataFrame, topic: str) -> DataFrame:
    return records.where(F.isnull("topic") | (F.col("topic") == topic)).select(
        *RECORD_COLUMNS
    )


def read_topic(
    spark: SparkSession,
    source: str,
    topic: str = DEFAULT_TOPIC,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read all records currently in a topic as a batch."""
    if config := kafka_options(source, properties):
        return from_kafka_columns(
            spark.read.load(format="kafka", subscribe=topic, **config)
        )
    records = spark.read.schema(FOLDER_RECORDS_SCHEMA).parquet(
        source, recursiveFileLookup=True
    )
    return _filter_by_topic(records, topic)


def stream_topic(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    topic: str = DEFAULT_TOPIC,
    starting: str = "earliest",
    max_per_batch: int | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream a topic from its ``earliest`` or ``latest`` offsets.

    ``starting`` applies to the first run with a given ``checkpoint``; later runs resume where the
    previous one stopped. ``max_per_batch`` counts records for Kafka and files for a folder.
    """
    if starting not in ("earliest", "latest"):
        raise ValueError(f"starting must be 'earliest' or 'latest', got {starting!r}")
    if config := kafka_options(source, properties):
        options = {**config, "subscribe": topic, "startingOffsets": starting}
        if max_per_batch:
            options["maxOffsetsPerTrigger"] = max_per_batch
        return from_kafka_columns(spark.readStream.load(format="kafka", **options))

    reader = file_stream_reader(spark, max_per_batch).schema(FOLDER_RECORDS_SCHEMA)
    records = _filter_by_topic(reader.parquet(source), topic)
    if starting == "earliest":
        return records
    offsets_path = f"{checkpoint}/start"
    if not storage.exists(spark, f"{offsets_path}/_SUCCESS"):
        by_partition = read_topic(spark, source, topic).groupBy("partition_no")
        by_partition.agg(F.max("record_offset").alias("skip_to")).write.parquet(
            offsets_path, mode="overwrite"
        )
    return (
        records.join(spark.read.parquet(offsets_path), "partition_no", "left")
        .where(F.isnull("skip_to") | (F.col("record_offset") > F.col("skip_to")))
        .drop("skip_to")
    )


def parse_topic(records: DataFrame) -> DataFrame:
    """Parse each ``record_value`` as an item line whose fields may be padded.

    Spaces and control characters are trimmed from every field. Reject reasons are ``no_value``,
    ``bad_encoding`` and those of :func:`parse_item_lines`.
    """
    text = F.try_validate_utf8(F.col("record_value").cast("string"))
    parsed_df = parse_item_lines(
        records.withColumn("raw_line", text),
        clean=lambda field: F.btrim(field, F.lit(_TRIM_CHARS)),
    )
    reason = (
        F.when(F.isnull("record_value"), "no_value")
        .when(F.isnull("raw_line"), "bad_encoding")
        .otherwise(F.col("reject_reason"))
    )
    return parsed_df.withColumn("reject_reason", reason).drop("raw_line")
