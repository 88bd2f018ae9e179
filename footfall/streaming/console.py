"""Tail a streaming job's output on the console."""

from pyspark.sql import SparkSession

from footfall.sinks.tables import read_table
from footfall.sources.files import file_stream_reader
from footfall.storage import create_work_folder
from footfall.streaming.job import StreamingJob


def watch(spark: SparkSession, table: str, rows: int = 100) -> StreamingJob:
    """Print the rows a streaming job appends to a table. Its first batch must already exist."""
    schema = spark.read.parquet(table, recursiveFileLookup=True).schema
    stream = file_stream_reader(spark).schema(schema).parquet(table)
    writer = stream.writeStream.format("console").options(numRows=rows, truncate=False)
    return StreamingJob(
        spark,
        create_work_folder(spark),
        writer,
        lambda: read_table(spark, table, schema),
    )
