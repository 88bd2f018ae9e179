"""Named queries that each apply one operator to a full table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import (
    byte_bpe,
    decontamination,
    html_text,
    language,
    licenses,
    near_duplicates,
    quality,
    token_counts,
)
from footfall.llm.corpus import read_repartitioned, read_table, get_tokenizer_path

BYTE_BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def _in_fold(fold: int, folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def quality_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score the quality of every document, holding out a third of the labels from training."""
    is_held_out = _in_fold(1, folds=3)
    labels = read_table(spark, corpus, "labels").where(~is_held_out)
    model = quality.fit_quality(read_table(spark, corpus, "documents"), labels)
    return quality.score_quality(
        read_repartitioned(spark, corpus, "documents"), model
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= quality.QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def count_unigram_tokens(spark: SparkSession, corpus: str) -> DataFrame:
    """Count the tokens in each document's most likely SentencePiece segmentation."""
    pieces = token_counts.read_pieces(get_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    return token_counts.count_tokens(
        read_repartitioned(spark, corpus, "documents"), pieces
    )


def document_languages(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict the language of every document, holding out a fifth of them from training."""
    is_held_out = _in_fold(0, folds=5)
    model = language.fit_languages(
        read_table(spark, corpus, "documents").where(~is_held_out)
    )
    return language.identify_languages(
        read_repartitioned(spark, corpus, "documents"), model
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("language").alias("lang_pred"),
        "score",
        "rejected",
    )


def find_duplicate_clusters(spark: SparkSession, corpus: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicates.cluster_near_duplicates(
        read_repartitioned(spark, corpus, "documents")
    )


def compute_byte_bpe_round_trips(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = byte_bpe.Vocabulary.read(get_tokenizer_path(BYTE_BPE_RANKS_FILE))
    round_trip = byte_bpe.encode_and_decode("text", vocabulary).alias("trip")
    round_trips = read_repartitioned(spark, corpus, "documents").select(
        "doc_id", round_trip
    )
    joined_ids = F.array_join(F.col("trip.token_ids").cast("array<string>"), " ")
    return round_trips.select(
        "doc_id",
        F.size("trip.token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def detect_document_licenses(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's best-matching licence, if any, and all licences detected in it."""
    best_match = F.get("matches", 0)
    return licenses.scan_licenses(
        read_repartitioned(spark, corpus, "documents")
    ).select(
        "doc_id",
        *(
            best_match[field].alias(field)
            for field in ("license", "dice", "first_word", "last_word")
        ),
        F.array_join(F.sort_array("matches.license"), ",").alias("licenses"),
    )


def extract_page_texts(spark: SparkSession, corpus: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = html_text.extract_main_text(read_repartitioned(spark, corpus, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def detect_benchmark_contamination(spark: SparkSession, corpus: str) -> DataFrame:
    """Flag whether each document contains a benchmark passage and report the closest match."""
    docs = read_repartitioned(spark, corpus, "documents")
    leaks = decontamination.find_leaks(docs, read_table(spark, corpus, "benchmark"))
    return decontamination.flag_contaminated(
        read_table(spark, corpus, "documents"), leaks
    )
