"""Test fuzzy matching of benchmark items against a dynamic-programming edit distance reference."""

from __future__ import annotations

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm import decontamination, queries
from rollbook.llm.corpus import read_table
from rollbook.llm.decontamination import closest_ending, drop_contaminated, mark_leaks
from rollbook.operators.columns import create_literal_df
from tests.llm.odd_rows import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    PLAIN_TEXT,
    collect_results_by_text,
    in_order,
    create_text_df,
)


def edit_distances_by_end(pattern, text, free_start: bool = True) -> list[int]:
    row = [0 if free_start else end for end in range(len(text) + 1)]
    for length, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [length]
        for end, text_token in enumerate(text, 1):
            row.append(
                min(
                    prev_row[end] + 1,
                    row[-1] + 1,
                    prev_row[end - 1] + (pattern_token != text_token),
                )
            )
    return row


@settings(deadline=None, derandomize=True, database=None)
@given(st.text("abc", min_size=1, max_size=150), st.text("abc", max_size=200))
def test_bit_parallel_distance_matches_reference(pattern, text):
    distances = edit_distances_by_end(pattern, text)
    assert closest_ending(pattern, text) == (
        min(distances),
        distances.index(min(distances)),
    )


@pytest.mark.parametrize(
    ("rate", "block_chars"), [(0.2, 10**6), (0.34, 150), (0, 10**6)]
)
def test_finds_all_matches_within_error_rate(spark, rate, block_chars):
    rng = Random(1)
    items = [rng.choices("abcd", k=rng.randint(3, 16)) for _ in range(20)]
    texts = [rng.choices("abcd", k=rng.randint(0, 60)) for _ in range(60)]
    docs_df, items_df = (
        create_text_df(spark, map(" ".join, rows), key)
        for rows, key in ((texts, "doc_id"), (items, "item_id"))
    )
    leaks_by_doc = in_order(
        mark_leaks(docs_df, items_df, error_rate=rate, block_chars=block_chars), "leaks"
    )
    assert any(leaks_by_doc)
    for text, leaks in zip(texts, leaks_by_doc):
        min_distances = [
            (item_id, min(edit_distances_by_end(item, text)))
            for item_id, item in enumerate(items)
        ]
        assert [leak[:2] for leak in leaks] == [
            (n, d) for n, d in min_distances if d <= rate * len(items[n])
        ]
        for item_id, distance, start, end in leaks:
            span = " ".join(text)[start:end].split()
            assert (
                edit_distances_by_end(items[item_id], span, free_start=False)[-1]
                == distance
            )


def test_matches_are_independent_of_batch_size(monkeypatch):
    rng = Random(2)
    items = [" ".join(rng.choices("abc", k=rng.randint(3, 20))) for _ in range(30)]
    texts = [" ".join(rng.choices("abcd", k=rng.randint(0, 80))) for _ in range(40)]
    index = decontamination._ItemIndex(list(range(len(items))), items, 0.25)
    expected = list(map(sorted, index.leaks(texts)))
    monkeypatch.setattr(decontamination, "_WORDS_AT_ONCE", 1)
    assert any(expected) and list(map(sorted, index.leaks(texts))) == expected


def test_common_prefix_does_not_trigger_verification_of_every_item(monkeypatch):
    def make_question(item_id: int) -> str:
        return "which of the following is " + " ".join(
            f"w{item_id}x{position}" for position in range(20)
        )

    verified_patterns = []

    def closest_ending_spy(pattern, text):
        verified_patterns.append(pattern)
        return closest_ending(pattern, text)

    monkeypatch.setattr(decontamination, "closest_ending", closest_ending_spy)
    index = decontamination._ItemIndex(
        list(range(500)), list(map(make_question, range(500))), 0.2
    )
    leaks_by_doc = index.leaks([make_question(7), *map(make_question, range(500, 600))])
    assert leaks_by_doc == [[(7, 0, 0, len(make_question(7)))]] + [[]] * 100
    assert len(verified_patterns) == 2


def test_handles_case_punctuation_and_unspaced_scripts(spark):
    items_df = create_text_df(
        spark, ["What is the capital of Éire?", "日本の首都はどこですか"], "item_id"
    )
    docs_df = create_text_df(
        spark,
        [
            "🙂 WHAT is\nthe *capitol* of ÉIRE!",
            "問:日本の首府はどこですか。",
            "of Éire",
        ],
    )
    assert in_order(mark_leaks(docs_df, items_df), "leaks") == [
        [(0, 1, 2, 31)],
        [(1, 1, 2, 13)],
        [],
    ]


def test_query_flags_only_documents_containing_benchmark_items(
    spark, larger_data, documents
):
    items = [row.text for row in read_table(spark, larger_data, "benchmark").collect()]
    expected = [
        any(item in text for item in items) for text in in_order(documents, "text")
    ]
    assert any(expected)
    assert (
        in_order(queries.benchmark_leaks(spark, larger_data), "contaminated")
        == expected
    )


def test_handles_edge_cases_and_empty_input(spark, odd):
    rows = [
        (1, PLAIN_TEXT),
        (1, PLAIN_TEXT),
        (None, LONG_TEXT[-300:]),
        (2, None),
        (3, ""),
        (4, "?!"),
    ]
    items_df = create_literal_df(spark, rows, "item_id bigint, text string")
    leaks_by_text = {
        text: leaks
        for text, leaks in collect_results_by_text(
            mark_leaks(odd, items_df), "leaks"
        ).items()
        if leaks
    }
    assert leaks_by_text.pop(PLAIN_TEXT) == [(1, 0, 0, len(PLAIN_TEXT))]
    assert [leak.item_id for leak in leaks_by_text.pop(LONG_TEXT)] == [
        None
    ] and not leaks_by_text

    clean_df = drop_contaminated(odd, items_df)
    assert (clean_df.columns, clean_df.count()) == (
        odd.columns,
        len(EDGE_CASE_ROWS) - 4,
    )
    assert drop_contaminated(odd, items_df.limit(0)).count() == len(EDGE_CASE_ROWS)
    assert mark_leaks(odd.limit(0), items_df).collect() == []
