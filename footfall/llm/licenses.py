"""Detect licences in documents using the Dice coefficient of word bigrams.

A licence is usually a small part of a document, so each template is compared with passages of the
same length. Size bounds keep this cheap: a passage with a Dice coefficient of ``t`` shares at least
``t / (2 - t)`` of the template's bigrams. Before any passage is extracted, templates are pruned by
checking this bound first against the document's total number of licence bigrams, and then against
its overlap with the template.

The scan is a single projection of built-in functions, with no shuffle and no Python UDFs.
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.license_templates import TEMPLATES

MIN_DICE = 0.8
MAX_TEMPLATE_CHARS = 1_000_000


def _with_bigrams(df: DataFrame, key_col: str) -> DataFrame:
    """Select ``key_col`` and the hashed word ``bigrams`` of the normalised ``text`` column."""
    normalised = F.replace(
        F.lower(F.col("text").cast("string")), F.lit("licenc"), F.lit("licens")
    )
    words = F.regexp_extract_all(
        F.coalesce(normalised, F.lit("")), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    bigrams = F.transform(
        F.slice("words", 2, F.size("words")),
        lambda word, i: F.xxhash64(F.get("words", i), word),
    )
    return df.select(key_col, words.alias("words")).select(
        key_col, bigrams.alias("bigrams")
    )


def _build_template_arrays(
    spark: SparkSession, templates: Sequence[tuple[str, str]], min_dice: float
) -> tuple[Column, Column]:
    """Return two array literals: the template structs and their combined bigram vocabulary."""
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates have more than {MAX_TEMPLATE_CHARS} characters"
        )
    templates_df = spark.sql(
        "SELECT posexplode(:texts) AS (number, text)",
        {"texts": [text for _, text in templates]},
    )
    entries, vocabulary = [], set()
    for index, bigrams in _with_bigrams(templates_df, "number").collect():
        if not bigrams:
            raise ValueError(
                f"a template of {templates[index][0]} has fewer than two words"
            )
        distinct_bigrams = sorted(set(bigrams))
        vocabulary.update(distinct_bigrams)
        entries.append(
            {
                "license": templates[index][0],
                "bigrams": distinct_bigrams,
                "opening": bigrams[0],
                "length": len(bigrams),
                "least_shared": math.ceil(
                    len(distinct_bigrams) * min_dice / (2 - min_dice) - 1e-9
                ),
            }
        )
    fields = "license string, bigrams array<bigint>, opening bigint, length int, least_shared int"
    return _array_literal(entries, f"struct<{fields}>"), _array_literal(
        sorted(vocabulary), "bigint"
    )


def _array_literal(values: list, element_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def _score_passages(template: Column) -> Column:
    """Score a template against each passage that starts a run of the template's bigrams.

    ``misfit`` is the size of the bigram sets' symmetric difference minus the size of their
    intersection, so lower is better. It ranks a licence ahead of both a shorter licence that it
    contains and a longer one that matches less closely.
    """
    bigrams = F.col("bigrams")

    def index_if_run_start(bigram: Column, i: Column) -> Column:
        prev_in_template = F.array_contains(template["bigrams"], F.get(bigrams, i - 1))
        is_start = (i == 0) | (bigram == template["opening"]) | ~prev_in_template
        return F.when(F.array_contains(template["bigrams"], bigram) & is_start, i)

    def score_passage(start: Column) -> Column:
        passage = F.slice(bigrams, start + 1, template["length"])
        overlap = F.size(F.array_intersect(passage, template["bigrams"]))
        total_size = F.size(F.array_distinct(passage)) + F.size(template["bigrams"])
        return F.struct(
            (total_size - 3 * overlap).alias("misfit"),
            start.alias("first_word"),
            template["license"].alias("license"),
            (start + F.size(passage)).alias("last_word"),
            (2 * overlap / total_size).alias("dice"),
        )

    return F.transform(
        F.filter(F.transform(bigrams, index_if_run_start), lambda i: i >= 0),
        score_passage,
    )


def _deduplicate_matches(matches: Column) -> Column:
    """Keep the best match among overlapping matches, then the best match per licence.

    Both steps run in a single pass in text order, with the most recently kept match at the head of
    the accumulator. A new match overlaps it if either span contains the other's midpoint.
    """

    def midpoint(match: Column) -> Column:
        return (match["first_word"] + match["last_word"]) / 2

    def keep_best_per_license(acc: Column) -> Column:
        def has_better_match(match: Column) -> Column:
            return F.exists(
                acc, lambda other: (other.license == match.license) & (other < match)
            )

        return F.filter(acc, lambda match: ~has_better_match(match))

    def merge_match(acc: Column, match: Column) -> Column:
        latest = F.get(acc, 0)
        rest = F.slice(acc, 2, F.size(acc))
        overlaps = (midpoint(match) <= latest["last_word"]) | (
            match["first_word"] <= midpoint(latest)
        )
        prepended = F.concat(F.array(match), keep_best_per_license(acc))
        return F.when(
            overlaps, F.concat(F.array(F.least(latest, match)), rest)
        ).otherwise(prepended)

    keyed_by_start = F.transform(
        matches, lambda match: F.struct(match["first_word"], match.alias("match"))
    )
    deduplicated = F.aggregate(
        F.sort_array(keyed_by_start)["match"],
        F.slice(matches, 1, 0),
        merge_match,
        keep_best_per_license,
    )
    return F.sort_array(deduplicated)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Return each ``doc_id`` with its ``matches``, one per detected licence, best match first.

    ``templates`` holds ``(license_id, text)`` pairs, where each text has at least two words. Each
    match has a ``license``, a ``dice`` score and the zero-based ``first_word`` and ``last_word``
    positions of its passage. Matching ignores case, punctuation, line breaks and the spelling of
    "licence". Ties are broken by earliest passage, then by licence id. Null and empty texts have no
    matches. The output has one row per input row, and other columns are ignored.
    """
    if not templates or not 0 < min_dice <= 1:
        raise ValueError(
            "there must be templates, and min_dice must be above 0 and at most 1"
        )
    template_array, vocabulary = _build_template_arrays(
        docs.sparkSession, templates, min_dice
    )

    def is_candidate(template: Column) -> Column:
        overlap = F.size(F.array_intersect(template["bigrams"], "known"))
        return (F.size("known") >= template["least_shared"]) & (
            overlap >= template["least_shared"]
        )

    passages = F.flatten(
        F.transform(F.filter(template_array, is_candidate), _score_passages)
    )
    matches = F.transform(
        _deduplicate_matches(F.col("fits")), lambda match: match.dropFields("misfit")
    )
    return (
        _with_bigrams(docs, "doc_id")
        .withColumn("known", F.array_intersect("bigrams", vocabulary))
        .withColumn(
            "fits", F.filter(passages, lambda passage: passage["dice"] >= min_dice)
        )
        .select("doc_id", matches.alias("matches"))
    )
