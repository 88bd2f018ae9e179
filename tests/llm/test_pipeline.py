"""Tests for the corpus pipeline and classifier queries. The small fixture corpus is synthetic."""

import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from footfall.llm import byte_bpe, queries
from footfall.llm.corpus import read_table
from footfall.storage import materialize
from tests.llm.samples import collect_sorted, junk, prose, perturb_text, table

BENCHMARK_ITEM = prose("item", 30)
CLEAN_DOCS = {doc_id: prose(doc_id, 150) for doc_id in range(30)}
DROPPED_DOCS_BY_STAGE = {
    "language_id": {
        100: None,
        101: "",
        102: "12 34",
        103: "Мы долго гуляли вдоль реки утром.",
    },
    "quality": {doc_id: junk(doc_id) for doc_id in range(200, 230)},
    "near_dedup": {300: CLEAN_DOCS[0], 301: perturb_text(CLEAN_DOCS[1], 1, 0)},
    "decontamination": {400: f"{prose(400)} {BENCHMARK_ITEM} {prose(401)}"},
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    texts = CLEAN_DOCS | {
        doc_id: text
        for group in DROPPED_DOCS_BY_STAGE.values()
        for doc_id, text in group.items()
    }
    unknown_language_docs = DROPPED_DOCS_BY_STAGE["language_id"]
    docs = [
        (
            doc_id,
            text,
            None if doc_id in unknown_language_docs else "north",
            "web",
            len(text or ""),
        )
        for doc_id, text in [*texts.items(), (2, CLEAN_DOCS[2])]
    ]
    labels = [
        *((doc_id, 1) for doc_id in CLEAN_DOCS),
        *((doc_id, 0) for doc_id in DROPPED_DOCS_BY_STAGE["quality"]),
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, schema, rows in [
        (
            "documents",
            "doc_id long, text string, lang string, source string, n_chars long",
            docs,
        ),
        ("labels", "doc_id long, quality int", labels),
        ("benchmark", "item_id long, text string", [(0, BENCHMARK_ITEM)]),
    ]:
        table(spark, schema, rows).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, corpus):
    extra_columns = dict.fromkeys(
        ["score", "rejected", "class_id", "wanted_id", "token_ids"], F.lit("x")
    )
    docs = read_table(spark, corpus, "documents").withColumns(extra_columns)
    input_dtypes = docs.dtypes
    expected_ids = {
        *CLEAN_DOCS,
        *DROPPED_DOCS_BY_STAGE["near_dedup"],
        *DROPPED_DOCS_BY_STAGE["decontamination"],
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus))
        actual_ids = {row.doc_id for row in docs.collect()}
        expected_ids = expected_ids - set(DROPPED_DOCS_BY_STAGE[name])
        assert docs.dtypes == input_dtypes
        assert actual_ids >= expected_ids and actual_ids.isdisjoint(
            DROPPED_DOCS_BY_STAGE[name]
        )


def test_pipeline_outputs_token_ids_for_clean_documents(spark, corpus, vocabulary):
    decoded = byte_bpe.decode("token_ids", vocabulary).cast("string")
    result = corpus_pipeline.run(spark, corpus).select("doc_id", decoded)
    assert collect_sorted(result) == list(CLEAN_DOCS.items())


def test_each_stage_handles_empty_input(spark, corpus):
    empty_df = materialize(read_table(spark, corpus, "documents").limit(0))
    assert all(
        stage(spark, empty_df, corpus).isEmpty() for _, stage in corpus_pipeline.STAGES
    )


@pytest.mark.parametrize(
    "query, truth, is_right, fold",
    [
        (queries.quality_scores, "labels", "predicted = quality", (1, 3)),
        (queries.document_languages, "documents", "lang_pred = lang", (0, 5)),
    ],
)
def test_classifier_accuracy_on_held_out_documents(
    spark, data_dir, query, truth, is_right, fold
):
    sample_dir = f"{data_dir}/sf0.01"
    evaluation_df = query(spark, sample_dir).join(
        read_table(spark, sample_dir, truth), "doc_id"
    )
    rows = evaluation_df.selectExpr("string(doc_id)", "held_out", is_right).collect()
    assert all(
        row[1] == (zlib.crc32(row[0].encode()) % fold[1] == fold[0]) for row in rows
    )
    correct_flags = [is_correct for _, held_out, is_correct in rows if held_out]
    assert sum(correct_flags) >= 0.98 * len(correct_flags) > 0
