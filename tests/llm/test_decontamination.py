"""Benchmark items and their perturbations are synthetic test data."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from footfall.llm import decontamination
from footfall.llm.decontamination import LeakRule, PassageIndex
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    prose,
    to_string_array,
    table,
)

BENCHMARK_ITEMS = [prose(f"item {number}", 40) for number in range(6)]
LONG_ITEMS = st.text("abc", min_size=17, max_size=30)


def passages(item, length):
    return [
        item[start : start + length] for start in range(max(len(item) - length, 0) + 1)
    ]


def min_edit_distance(passage, text):
    costs = [0] * (len(text) + 1)
    for i, passage_char in enumerate(passage, 1):
        next_costs = [i]
        for j, char in enumerate(text):
            indel_cost = min(costs[j + 1], next_costs[-1]) + 1
            next_costs.append(min(costs[j] + (char != passage_char), indel_cost))
        costs = next_costs
    return min(costs)


@pytest.fixture
def benchmark(spark):
    edge_cases = [
        (6, None),
        (7, ""),
        (8, "the"),
        (9, BENCHMARK_ITEMS[0]),
        (0, BENCHMARK_ITEMS[0]),
        (None, prose("no id", 9)),
    ]
    return table(
        spark, "item_id long, text string", [*enumerate(BENCHMARK_ITEMS), *edge_cases]
    )


@pytest.mark.parametrize("hits_at_once", [5, 1 << 20])
@given(
    st.lists(
        st.text("ab", min_size=6, max_size=16) | LONG_ITEMS, min_size=1, max_size=3
    ),
    st.lists(
        st.text("ab", max_size=5) | st.text("aab", min_size=30, max_size=90), max_size=4
    ),
    st.sampled_from([0, 0.1, 0.25]),
    st.integers(2, 4),
)
def test_filtered_search_matches_brute_force(
    hits_at_once, items, texts, error_rate, gram_size
):
    rule = LeakRule(
        passage_chars=16, min_chars=6, error_rate=error_rate, gram=gram_size
    )
    first = items[0]
    texts += [
        first[1:],
        first[:-1],
        first[:3] + "a" + first[3:],
        first[5:13] + first[14:22],
    ]
    budgets = rule.budgets(np.minimum([*map(len, items)], 16))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(decontamination, "_HITS_AT_ONCE", hits_at_once)
        actual = (
            PassageIndex(to_string_array(items), rule)
            .search(to_string_array(texts))
            .to_pylist()
        )
    for text, leaks in zip(texts, actual, strict=True):
        distances = (
            min(min_edit_distance(passage, text) for passage in passages(item, 16))
            for item in items
        )
        expected = [
            (i, distance)
            for i, distance in enumerate(distances)
            if distance <= budgets[i]
        ]
        assert [(leak["section"], leak["edits"]) for leak in leaks] == expected


def test_finds_passage_at_any_offset_in_long_item():
    item = "".join(filter(str.isalpha, prose("long", 350)))
    rule = LeakRule(passage_chars=80)
    index = PassageIndex(rule.sections(to_string_array([item])).flatten(), rule)
    excerpts = passages(item, 80)
    assert len(item) > 2 * rule.section_chars

    def find_best_matches(texts):
        results = index.search(to_string_array(texts)).to_pylist()
        return [
            min(((leak["edits"], leak["end"]) for leak in leaks), default=None)
            for leaks in results
        ]

    def add_typos(excerpt, count):
        return "".join(
            "q" if i in range(5, 75, 10)[:count] else c for i, c in enumerate(excerpt)
        )

    assert set(find_best_matches(f"123{excerpt}456" for excerpt in excerpts)) == {
        (0, 83)
    }
    assert {
        edits
        for edits, _ in find_best_matches(add_typos(excerpt, 6) for excerpt in excerpts)
    } == {6}
    assert set(find_best_matches(add_typos(excerpt, 7) for excerpt in excerpts)) == {
        None
    }


def test_search_result_is_independent_of_other_texts_in_batch():
    rule = LeakRule()
    index = PassageIndex(
        rule.sections(to_string_array(BENCHMARK_ITEMS)).flatten(), rule
    )
    texts = [
        part
        for offset in range(100, 140)
        for part in (BENCHMARK_ITEMS[0][:100], BENCHMARK_ITEMS[0][offset:])
    ]
    batch_results = index.search(to_string_array(texts)).to_pylist()
    assert all(batch_results)
    assert batch_results == [
        index.search(to_string_array([text]))[0].as_py() for text in texts
    ]


@pytest.mark.parametrize("chars_per_shard", [600, 100_000])
def test_detects_full_partial_and_edited_items(spark, benchmark, chars_per_shard):
    item_with_typos = "".join(
        "q" if i % 19 == 7 else char for i, char in enumerate(BENCHMARK_ITEMS[2])
    )
    contaminated_texts = [
        f"😀 {prose(1, 100_000)} {BENCHMARK_ITEMS[0]} {prose(2)}",
        BENCHMARK_ITEMS[1].upper().replace(" ", " \n* "),
        f"{prose(3)} {item_with_typos}",
        f"{prose(4)} {' '.join(BENCHMARK_ITEMS[3].split()[9:22])} {prose(5)}",
        prose("no id", 9),
    ]
    clean_texts = [
        prose(6, 5000),
        BENCHMARK_ITEMS[4][:50],
        BENCHMARK_ITEMS[4][50:100],
        " ".join(BENCHMARK_ITEMS[5].split()[::-1]),
    ]
    docs = make_documents(spark, contaminated_texts + clean_texts + EDGE_CASE_TEXTS)
    leaks = decontamination.find_leaks(docs, benchmark, chars_per_shard=chars_per_shard)
    actual = collect_sorted(decontamination.flag_contaminated(docs, leaks))
    assert [row.item_id for row in actual if row.contaminated] == [0, 1, 2, 3, None]
    assert [row.edits > 0 for row in actual[:5]] == [False, False, True, False, False]
    matched_text = contaminated_texts[0][
        contaminated_texts[0].index(BENCHMARK_ITEMS[0]) : actual[0].end
    ]
    assert (
        len(matched_text.replace(",", "").replace(".", "")) == LeakRule().passage_chars
    )
    clean_docs = decontamination.drop_contaminated(
        docs, benchmark, chars_per_shard=chars_per_shard
    )
    assert [
        row.text for row in collect_sorted(clean_docs)
    ] == clean_texts + EDGE_CASE_TEXTS


def test_searches_repetitive_text_in_chunks():
    index = PassageIndex(to_string_array(["a" * 80]), LeakRule(passage_chars=80))
    actual = index.search(to_string_array(["a" * 100_000, "ab" * 1000])).to_pylist()
    assert actual == [[{"section": 0, "edits": 0, "end": 80}], []]


def test_empty_benchmark_matches_nothing(spark, benchmark):
    docs = make_documents(spark, BENCHMARK_ITEMS)
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == len(
        BENCHMARK_ITEMS
    )
