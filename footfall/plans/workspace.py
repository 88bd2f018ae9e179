"""Input staging and output paths for jobs run by the named queries."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from footfall import storage
from footfall.sources.lines import write_lines
from footfall.sources.warehouse import Warehouse


@contextmanager
def text_files(spark: SparkSession, warehouse: str, feed: str) -> Iterator[str]:
    """Stage an archived feed as text files in a temporary directory and yield its path."""
    with storage.temporary_folder(spark) as temp_dir:
        write_lines(Warehouse(spark, warehouse).table(feed), f"{temp_dir}/{feed}")
        yield f"{temp_dir}/{feed}"


def create_output_paths(spark: SparkSession, *names: str) -> dict[str, str]:
    """Map each output name to a path in a new working directory."""
    work_dir = storage.create_work_folder(spark)
    return {name: f"{work_dir}/{name}" for name in names}
