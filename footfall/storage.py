"""Utilities for the cluster's shared file system.

Intermediate results are materialized as tables under ``spark.checkpoint.dir``, so they survive
executor loss. This module only deletes work folders that it created in the current process.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, Observation, SparkSession

_work_folders: set[str] = set()
_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file rather than a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of the files in a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the names in ``folder`` that match a glob, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    return sorted(
        entry.getPath().getName() for entry in fs.globStatus(hadoop_path) or []
    )


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it does not exist, and return its path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder within one file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="footfall-"))
    return sc.getCheckpointDir()


def create_work_folder(spark: SparkSession) -> str:
    """Create a shared work folder that is retained until :func:`remove_work_folders` is called."""
    path = make_folder(spark, f"{_shared_root(spark)}/footfall-{uuid.uuid4().hex}")
    _work_folders.add(path)
    return path


def _remove_work_folder(spark: SparkSession, path: str) -> None:
    _work_folders.remove(path)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a work folder and delete it when the ``with`` block exits."""
    path = create_work_folder(spark)
    try:
        yield path
    finally:
        _remove_work_folder(spark, path)


def remove_work_folders(spark: SparkSession) -> None:
    """Delete this process's work folders. Call only after all results are consumed or saved."""
    for path in list(_work_folders):
        _remove_work_folder(spark, path)


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to a Parquet table in a work folder and read it back.

    This truncates the lineage. Unlike a checkpoint, the table is compressed, supports column
    pruning and gives the optimizer accurate size statistics. Without a ``folder`` it is retained
    until the enclosing :func:`scratch_tables` block exits or, outside such a block, until
    :func:`remove_work_folders` is called.
    """
    spark = rows.sparkSession
    path = f"{folder or _scratch_folder.get() or create_work_folder(spark)}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return ``aggregates`` computed in the same pass."""
    observation = Observation()
    metrics = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return materialize(rows.observe(observation, *metrics)), observation.get


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """Scope materialized tables to a ``with`` block and delete them on exit."""
    with temporary_folder(spark) as folder:
        token = _scratch_folder.set(folder)
        try:
            yield
        finally:
            _scratch_folder.reset(token)


def keeps_only_result(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and delete its intermediate tables."""

    @wraps(compute)
    def wrapper(*args, **kwargs) -> DataFrame:
        spark = SparkSession.active()
        result_folder = _scratch_folder.get() or create_work_folder(spark)
        with scratch_tables(spark):
            return materialize(compute(*args, **kwargs), result_folder)

    return wrapper


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block, without truncating the lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
