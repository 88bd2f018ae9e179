"""Read corpus tables, each stored as ``<name>.parquet``, and locate tokenizer files.

===============  ========================================
documents        doc_id, text, lang, source, n_chars
labels           doc_id, quality (0 or 1), for some documents
benchmark        item_id, text
pages            page_id, url, html
conversations    conv_id, turn, role, text
===============  ========================================
"""

import os

from pyspark.sql import DataFrame, SparkSession

from footfall import storage

_MIN_TASK_BYTES = 1 << 19
_MAX_TASK_BYTES = 1 << 27


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table without repartitioning it."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def read_repartitioned(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table for expensive per-row processing.

    A small table with few files is repartitioned to avoid leaving cores idle.
    """
    df = read_table(spark, corpus_dir, name)
    cores = spark.sparkContext.defaultParallelism
    num_files = len(df.inputFiles())
    if num_files >= cores:
        return df
    size = storage.size_in_bytes(spark, f"{corpus_dir}/{name}.parquet")
    tasks = min(size // _MIN_TASK_BYTES, cores)
    return (
        df.repartition(tasks)
        if num_files < tasks and size < cores * _MAX_TASK_BYTES
        else df
    )


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
