"""Table sinks for full overwrites, partition overwrites and micro-batch writes.

Reruns overwrite previous output. To prevent data loss from a misconfigured path, outputs contain
an ownership marker file, and writes to a non-empty directory without the marker are rejected.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall import storage

_OWNER_MARKER = "_footfall"


def _require_owned_or_empty(
    spark: SparkSession, path: str, contents: str = "*"
) -> None:
    if storage.exists(spark, f"{path}/{_OWNER_MARKER}"):
        return
    if storage.is_file(spark, path) or storage.list_names(spark, path, contents):
        raise FileExistsError(
            f"{path} is not the output of an earlier run and is left as it is"
        )


def claim_output_folder(spark: SparkSession, path: str) -> None:
    """Mark a directory as owned for incremental writes. Existing hidden files are allowed."""
    _require_owned_or_empty(spark, path, contents="[^_.]*")
    storage.touch(spark, f"{path}/{_OWNER_MARKER}")


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the ``schema`` columns from a table, or return an empty DataFrame if it is missing."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    paths = [path] if storage.exists(spark, path) else []
    return spark.read.load(paths, file_format, struct_type).select(*struct_type.names)


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Overwrite the table with ``rows`` and return the data read back from storage."""
    spark = rows.sparkSession
    # Overwrite clears the directory, so keep the marker in its parent until the write completes.
    parent, name = posixpath.split(path.rstrip("/"))
    pending_marker = posixpath.join(parent, f"{_OWNER_MARKER}-writing-{name}")
    if not storage.exists(spark, pending_marker):
        _require_owned_or_empty(spark, path)
        storage.touch(spark, pending_marker)
    rows.write.save(
        path, file_format, "overwrite", partition_by, partitionOverwriteMode="static"
    )
    storage.move(spark, pending_marker, f"{path}/{_OWNER_MARKER}")
    return read_table(spark, path, rows.schema, file_format)


def overwrite_partitions(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    claim_output_folder(rows.sparkSession, path)
    rows.write.save(
        path, "parquet", "overwrite", partition_by, partitionOverwriteMode="dynamic"
    )


def batch_folder(path: str, batch_id: int) -> str:
    """Return a micro-batch's directory path, zero-padded so that names sort by batch ID."""
    return f"{path}/batch={batch_id:010d}"


def write_batch(
    rows: DataFrame, path: str, batch_id: int, file_format: str = "parquet"
) -> None:
    """Write a micro-batch idempotently, so a retry after a restart creates no duplicates."""
    claim_output_folder(rows.sparkSession, path)
    rows.write.save(batch_folder(path, batch_id), file_format, "overwrite")
