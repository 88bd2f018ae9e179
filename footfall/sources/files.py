"""Streaming file source that monitors a folder for new files."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


def file_stream_reader(
    spark: SparkSession, max_files: int | None = None
) -> DataStreamReader:
    """Return a stream reader that finds new files recursively, up to ``max_files`` per batch."""
    # By default Spark silently skips a file that is a week older than the newest one it has seen.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader
