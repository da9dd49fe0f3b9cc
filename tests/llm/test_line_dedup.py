"""Tests for line deduplication, using brute-force pairwise comparison as the reference."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from adresar.llm.line_dedup import dedup_lines, within_edits
from tests.llm import brute
from tests.llm.made_up import EDGE_CASE_TEXTS, TextGenerator, create_df
from tests.support import collect_rows


@given(st.text("abé", max_size=7), st.text("abé", max_size=7), st.integers(0, 3))
def test_within_edits_matches_levenshtein(a, b, max_edits):
    assert within_edits(a, b, max_edits) == (brute.levenshtein(a, b) <= max_edits)


@pytest.mark.parametrize(("max_edits", "min_fuzzy_chars"), [(0, 20), (1, 20), (2, 1)])
def test_removes_only_near_duplicates_of_earlier_lines(
    spark, max_edits, min_fuzzy_chars
):
    generator = TextGenerator(max_edits)
    base_lines = [generator.line(count) for count in (1, 2, 3, 4, 4, 5, 6, 7)] + [
        "a" * 21,
        "",
        "  ",
    ]
    lines = [
        generator.misspelt(generator.choice(base_lines), generator.randint(0, 3))
        for _ in range(240)
    ]
    texts = EDGE_CASE_TEXTS + [
        generator.choice(["\n", "\r\n"]).join(lines[n::40]) for n in range(40)
    ]
    expected = brute.find_duplicate_lines(texts, max_edits, min_fuzzy_chars)
    actual = collect_rows(
        dedup_lines(create_df(spark, enumerate(texts)), max_edits, min_fuzzy_chars)
    )
    assert len(actual) == len(texts)
    for row in actual:
        text, removed_lines = texts[row["doc_id"]], expected[row["doc_id"]]
        doc_lines = text.split("\n") if text else []
        expected_text = "\n".join(
            line for i, line in enumerate(doc_lines) if i not in removed_lines
        )
        assert (row["removed_lines"], row["n_lines"]) == (removed_lines, len(doc_lines))
        assert row["text"] == (text and expected_text)


def test_handles_long_lines_null_ids_and_duplicate_rows(spark):
    long_line = TextGenerator(1).line(30_000)
    rows = [
        (5, long_line),
        (5, long_line),
        (6, f"{long_line[:9]}#{long_line[9:]}\nown"),
        (0, "first"),
        (None, "first"),
    ]
    actual = collect_rows(dedup_lines(create_df(spark, rows)).orderBy("doc_id"))
    assert [row["text"] for row in actual] == ["first", "", long_line, long_line, "own"]
