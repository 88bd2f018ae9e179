"""Contract tests for how every per-document operator handles edge-case input tables."""

import pytest
from pyspark.sql import functions as F

from footfall.llm import (
    byte_bpe,
    decontamination,
    fingerprints,
    language,
    licenses,
    quality,
    token_counts,
)
from tests.llm.samples import collect_sorted, prose, table

BENCHMARK_ITEM = prose("item", 10)
CONFLICTING_COLUMNS = """score language rejected verdict label counts hashes fingerprint token_ids n_tokens
words bigrams known fits matches item_id edits end""".split()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
        (2, None),
        (3, ""),
        (4, prose(4, 200_000)),
    ]
    base_df = table(spark, "doc_id long, text string", rows)
    invalid_utf8_df = spark.sql("SELECT 5L, string(unhex('61FF62'))")
    return base_df.union(invalid_utf8_df).withColumns(
        {"lang": F.lit("north"), "quality": F.lit(1)}
    )


@pytest.fixture(scope="module")
def operators(spark, docs, vocabulary):
    labelled_df = docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("x")))
    language_model = language.fit_languages(labelled_df)
    quality_model = quality.fit_quality(labelled_df, labelled_df)
    benchmark = table(
        spark, "item_id long, text string, section int", [(7, BENCHMARK_ITEM, 0)]
    )
    return {
        "quality": lambda df: quality.score_quality(df, quality_model),
        "fingerprints": fingerprints.fingerprint_documents,
        "token counts": lambda df: token_counts.count_tokens(
            df, {"▁th": -1.0, "e": -2.0}
        ),
        "language": lambda df: language.identify_languages(df, language_model),
        "byte bpe": lambda df: byte_bpe.encode_documents(df, vocabulary),
        "licenses": licenses.scan_licenses,
        "leaks": lambda df: decontamination.find_leaks(df, benchmark),
    }


@pytest.mark.parametrize(
    "name",
    [
        "quality",
        "fingerprints",
        "token counts",
        "language",
        "byte bpe",
        "licenses",
        "leaks",
    ],
)
def test_handles_nulls_duplicates_long_texts_extra_columns_and_empty_input(
    docs, operators, name
):
    result = operators[name](
        docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("x")))
    )
    actual = collect_sorted(result)
    assert actual[0][1:] == actual[1][1:] == actual[-1][1:]
    if name == "leaks":
        assert [row[:3] for row in actual] == [(1, 7, 0), (1, 7, 0), (None, 7, 0)]
    else:
        assert [row.doc_id for row in actual] == [1, 1, 2, 3, 4, 5, None]
        assert actual[2][1:] == actual[3][1:]
    empty_result = operators[name](docs.where("doc_id < 0"))
    assert (empty_result.dtypes, empty_result.collect()) == (result.dtypes, [])
