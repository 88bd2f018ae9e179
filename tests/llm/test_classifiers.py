import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm import language, quality
from footfall.llm.selection import sample_training_docs
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents,
    collect_sorted,
    junk,
    prose,
    to_string_array,
    table,
)

LABELLED_DOCS_SCHEMA = "doc_id long, text string, lang string"
LABELS_SCHEMA = "doc_id long, quality int"

# Synthetic sentences in languages that the model was not trained on.
UNKNOWN_LANGUAGE_TEXTS = [
    "Сегодня утром мы долго гуляли вдоль реки и говорили о будущей поездке в горы.",
    "今天早上我们沿着河边走了很久并且谈到了将来去山里旅行的计划",
    "Tänä aamuna kävelimme pitkään jokivartta pitkin ja puhuimme tulevasta matkasta vuorille.",
]


@pytest.fixture(scope="module")
def language_model(spark):
    examples = [
        (prose(seed, 60, lang), lang) for seed in range(40) for lang in SYLLABLES
    ]
    examples += [(None, "north"), ("123", "digits"), (prose(0), None)]
    rows = [(doc_id, *example) for doc_id, example in enumerate(examples)]
    rows += [rows[0], (None, prose(1), "anonymous")]
    return language.fit_languages(
        table(spark, LABELLED_DOCS_SCHEMA, rows), examples_per_language=30
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    texts = [junk(seed) if seed % 3 == 0 else prose(seed) for seed in range(150)] + [
        None,
        "",
    ]
    labels = [(seed, int(seed % 3 > 0)) for seed in range(152)]
    labels += [labels[0], (None, 1), (1, None), (2, 7), (999, 1)]
    return quality.fit_quality(
        make_documents(spark, texts), table(spark, LABELS_SCHEMA, labels)
    )


def test_each_language_has_several_centroids(language_model):
    assert sorted(set(language_model.languages)) == sorted(SYLLABLES)
    assert all(1 < language_model.languages.count(lang) <= 4 for lang in SYLLABLES)


def test_identifies_language_of_held_out_texts_of_any_length(spark, language_model):
    cases = [
        (lang, num_words) for lang in SYLLABLES for num_words in (5, 20, 200, 100_000)
    ]
    docs_df = make_documents(
        spark, [prose("unseen", num_words, lang) for lang, num_words in cases]
    )
    actual = collect_sorted(language.identify_languages(docs_df, language_model))
    assert [(row.language, row.rejected) for row in actual] == [
        (lang, False) for lang, _ in cases
    ]
    assert all(0 < row.score <= 1 for row in actual)


def test_rejects_unknown_languages_and_texts_without_letters(spark, language_model):
    docs_df = make_documents(
        spark, [None, "", "12 ?!", "́", *UNKNOWN_LANGUAGE_TEXTS, prose("unseen")]
    )
    actual = collect_sorted(language.identify_languages(docs_df, language_model))
    assert [row[1:] for row in actual[:4]] == [("und", 0, True)] * 4
    assert all(row.rejected and row.language in SYLLABLES for row in actual[4:-1])
    assert language.keep_known_languages(
        docs_df, language_model
    ).collect() == docs_df.tail(1)


@pytest.mark.parametrize("count", [language.gram_counts, quality.term_counts])
def test_term_counts_are_independent_of_batching(count):
    unbatched_counts = np.vstack(
        [count(to_string_array([text])) for text in EDGE_CASE_TEXTS]
    )
    assert (count(to_string_array(EDGE_CASE_TEXTS)) == unbatched_counts).all()


def test_filters_out_held_out_low_quality_texts(spark, quality_model):
    texts = [
        make_text(seed, 40 + seed)
        for seed in range(200, 230)
        for make_text in (junk, prose)
    ]
    filtered_df = quality.keep_good_quality(make_documents(spark, texts), quality_model)
    assert [row.text for row in collect_sorted(filtered_df)] == texts[1::2]


def test_scores_match_brute_force_knn(spark, quality_model):
    texts = [
        f"{junk(seed, seed)} {prose(seed, 70 - seed)}" for seed in range(1, 70)
    ] + EDGE_CASE_TEXTS
    expected = []
    for embedding in quality_model.embed(to_string_array(texts)):
        votes = sorted(
            zip((quality_model.examples @ embedding).round(10), quality_model.labels)
        )
        votes = [vote for vote in votes if vote[0] >= votes[-25][0] and vote[0] > 0]
        expected.append(
            np.average([v[1] for v in votes], 0, [v[0] for v in votes]) if votes else 0
        )
    scores_df = quality.score_quality(
        make_documents(spark, texts), quality_model, neighbours=25
    )
    assert [row.score for row in collect_sorted(scores_df)] == pytest.approx(
        expected, abs=1e-6
    )
    assert any(0.1 < score < 0.9 for score in expected)
    assert len(quality_model.labels) == 152


def test_all_tied_neighbours_vote(spark):
    docs_df = make_documents(spark, [prose(1)] * 4)
    model = quality.fit_quality(
        docs_df, table(spark, LABELS_SCHEMA, enumerate([1, 1, 1, 0]))
    )
    assert {
        row.score for row in quality.score_quality(docs_df, model, 1).collect()
    } == {0.75}


def test_empty_training_set_yields_default_predictions(spark):
    empty_df = table(spark, LABELLED_DOCS_SCHEMA, [])
    docs_df = make_documents(spark, [prose(1)])
    languages_df = language.identify_languages(
        docs_df, language.fit_languages(empty_df)
    )
    scores_df = quality.score_quality(
        docs_df, quality.fit_quality(empty_df, table(spark, LABELS_SCHEMA, []))
    )
    assert (languages_df.first(), scores_df.first()) == ((0, "und", 0, True), (0, 0.5))


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = spark.range(3000).selectExpr(
        "id AS doc_id", "'x' AS text", "id % 500 = 0 AS label"
    )

    def collect_sample(df):
        return sample_training_docs(df, df, 50, per_label=True).sort("doc_id").collect()

    actual = collect_sample(docs_df)
    assert sorted(row.label for row in actual) == [False] * 50 + [True] * 6
    assert collect_sample(docs_df.repartition(5)) == actual
    with pytest.raises(ValueError, match="different labels"):
        collect_sample(docs_df.withColumn("label", F.col("doc_id")))
