import random
import re
import textwrap
from itertools import pairwise

import pytest

from footfall.llm.license_templates import TEMPLATES
from footfall.llm.licenses import scan_licenses
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    prose,
    perturb_text,
)


def collect_licenses(spark, texts):
    rows = collect_sorted(scan_licenses(make_documents(spark, texts)))
    return [sorted(match.license for match in row.matches) for row in rows]


def test_distinguishes_similar_templates_in_wrapped_prose(spark):
    texts = [
        textwrap.fill(f"{prose(1)} {text} {prose(2)}", 50) for _, text in TEMPLATES
    ]
    assert collect_licenses(spark, texts) == [
        [license_id] for license_id, _ in TEMPLATES
    ]


def test_detects_adjacent_notices_and_ignores_incidental_mentions(spark):
    cases = {
        "All rights reserved. LICENCED UNDER THE MIT LICENCE. Released under the MIT License.": [
            "LicenseRef-All-Rights-Reserved",
            "MIT",
        ],
        "This work is licensed under the GNU General Public License, version 3.": [
            "GPL-3.0"
        ],
        f"{prose(1, 100_000)} Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "Licensed under the GNU General Public License, version 2. "
        * 5000: ["GPL-2.0"],
        "The general public has all rights under the license of the software.": [],
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    assert collect_licenses(spark, cases) == list(cases.values())


def test_size_bounds_do_not_prune_valid_matches(spark):
    def extract_bigrams(text):
        return list(pairwise(re.findall(r"\w+", text)))

    rng = random.Random(2)
    template_text = " ".join(f"term{i}" for i in range(30))
    variants = [
        perturb_text(template_text, rng.randrange(4), i).replace(".", "")
        for i in range(60)
    ]
    texts = [
        f"{prose(1, 9)} {variant[: rng.randrange(90, 260)]}" for variant in variants
    ]
    actual = collect_sorted(
        scan_licenses(make_documents(spark, texts), [("Made-Up", template_text)])
    )
    template_bigrams = set(extract_bigrams(template_text))
    for text, row in zip(texts, actual):
        doc_bigrams = extract_bigrams(text)
        passages = [
            set(doc_bigrams[i : i + 29])
            for i in range(len(doc_bigrams))
            if doc_bigrams[i] in template_bigrams
        ]
        passages.sort(
            key=lambda passage: len(passage ^ template_bigrams)
            - len(passage & template_bigrams)
        )
        dice_scores = (
            2 * len(passage & template_bigrams) / (len(passage) + 29)
            for passage in passages
        )
        assert [match.dice for match in row.matches] == [
            score for score in dice_scores if score >= 0.8
        ][:1]
    assert 10 < sum(bool(row.matches) for row in actual) < 50


def test_scan_plan_has_no_python_udf_or_shuffle(spark):
    scan = scan_licenses(
        spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    )
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange|Join", plan)
    assert plan.count("regexp_extract_all") == 1


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="fewer than two words"):
        scan_licenses(make_documents(spark, ["MIT"]), [("MIT", "MIT")])
