"""Preprocess raw documents into token IDs for training.

The pipeline filters by language, filters by quality, deduplicates, removes benchmark contamination
and then tokenizes the remaining documents. Each stage's output is materialized as Parquet in shared
storage, so losing an executor never triggers recomputation of an earlier stage.

The language and quality classifiers are always trained on the labelled tables in the corpus
directory, regardless of which ``docs`` they are applied to.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from footfall import build_session, storage
from footfall.llm import byte_bpe, decontamination, language, near_duplicates, quality
from footfall.llm.corpus import read_repartitioned, read_table, get_tokenizer_path
from footfall.llm.queries import BYTE_BPE_RANKS_FILE


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that do not match any language in the corpus."""
    model = language.fit_languages(read_table(spark, sf_dir, "documents"))
    return language.keep_known_languages(docs, model)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose nearest labelled neighbours are mostly low quality."""
    labelled_docs, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return quality.keep_good_quality(docs, quality.fit_quality(labelled_docs, labels))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest document ID in each cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, ``token_ids`` and ``n_tokens``."""
    return byte_bpe.encode_documents(
        docs, byte_bpe.Vocabulary.read(get_tokenizer_path(BYTE_BPE_RANKS_FILE))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final output."""
    docs = read_repartitioned(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with storage.temporary_folder(spark) as temp_dir:
        for _, stage in filter_stages:
            docs = storage.materialize(stage(spark, docs, sf_dir), temp_dir)
        return storage.materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "corpus", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    try:
        run(spark, args.corpus).write.parquet(args.output)
    finally:
        storage.remove_work_folders(spark)


if __name__ == "__main__":
    main()
