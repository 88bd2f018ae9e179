"""Publish lines to a Kafka or file-backed topic."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall import storage
from footfall.sinks.tables import write_batch
from footfall.sources.topic import DEFAULT_TOPIC, kafka_options, read_topic

# Number of low bits that monotonically_increasing_id uses for the row number within a partition.
_ROW_NUMBER_BITS = 33


def to_messages(lines: DataFrame, topic: str) -> DataFrame:
    """Convert each ``raw_line`` to a message with a null key, using Spark's Kafka sink schema."""
    return lines.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.col("raw_line").cast("binary").alias("value"),
    )


def publish(
    lines: DataFrame,
    destination: str,
    topic: str = DEFAULT_TOPIC,
    properties: Mapping[str, str] | None = None,
    batch_id: int | None = None,
) -> None:
    """Publish each line to ``topic`` unchanged. Tasks write in parallel, so order is not preserved.

    For a file-backed topic, each task writes one partition at offsets above all existing ones, so
    topic consumers can read the output. A streaming job that is the directory's only writer passes
    its ``batch_id`` to make batch retries idempotent.
    """
    messages = to_messages(lines, topic)
    if producer_options := kafka_options(destination, properties):
        messages.write.save(format="kafka", **producer_options)
        return

    if batch_id is None:
        spark = lines.sparkSession
        existing_records = read_topic(
            spark, storage.make_folder(spark, destination), topic
        )
        next_offset = existing_records.agg(
            F.coalesce(F.max("record_offset") + 1, F.lit(0))
        ).first()[0]
    else:
        next_offset = batch_id << _ROW_NUMBER_BITS
    row_number = F.monotonically_increasing_id().bitwiseAND(2**_ROW_NUMBER_BITS - 1)
    records = messages.select(
        "topic",
        F.spark_partition_id().alias("partition_no"),
        (row_number + next_offset).alias("record_offset"),
        F.col("key").alias("record_key"),
        F.col("value").alias("record_value"),
        F.current_timestamp().alias("append_ts"),
    )
    if batch_id is None:
        records.write.parquet(destination, mode="append")
    else:
        write_batch(records, destination, batch_id)
