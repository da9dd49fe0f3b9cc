"""Tests for substring deduplication, using brute-force window counts as the reference."""

import duckdb
import numpy as np
import pytest

from adresar.llm import queries, queries_sql, substring_dedup
from adresar.llm.substring_dedup import remove_repeats, find_repeated_spans
from tests.llm import brute
from tests.llm.made_up import EDGE_CASE_TEXTS, TextGenerator, create_df
from tests.support import collect_rows


@pytest.mark.parametrize("window", [1, 6, 35])
def test_removes_only_words_in_duplicate_windows(spark, window):
    generator = TextGenerator(window)
    base_words = generator.words(12 * window)
    texts = [*EDGE_CASE_TEXTS, "la " * window, "lu " * (window + 1), "a b c " * window]
    texts.append(generator.line(20_000))
    for _ in range(30):
        starts = [generator.randrange(len(base_words)) for _ in range(2)]
        parts = [
            base_words[start : start + generator.randint(window - 1, 2 * window)]
            for start in starts
        ]
        words = parts[0] + generator.words(generator.randint(0, 3)) + parts[1]
        texts.append(
            "".join(generator.choice([" ", "\n", " \t"]) + word for word in words)
        )
    rows = [*enumerate(texts), (None, texts[-1]), *[(-1, generator.line(40))] * 2]
    remaining_words = brute.remove_duplicate_spans([text for _, text in rows], window)
    expected = [
        (doc_id, len(brute.words(text)), len(brute.words(text)) - len(words), words)
        for (doc_id, text), words in zip(rows, remaining_words)
    ]
    actual = [
        (row["doc_id"], row["n_words"], row["n_removed"], brute.words(row["text"]))
        for row in collect_rows(remove_repeats(create_df(spark, rows), window))
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_consecutive_windows_merge_into_one_span_until_path_branches(spark):
    rows = [(1, "x a b c d e f g"), (2, "a b c d e f g y"), (3, "z z d e f g")]
    spans = (
        find_repeated_spans(create_df(spark, rows), window=3).drop("passage").collect()
    )
    assert sorted(spans) == [
        (1, 1, 6, 2),
        (1, 4, 8, 3),
        (2, 0, 5, 2),
        (2, 3, 7, 3),
        (3, 2, 6, 3),
    ]


def test_ignores_hash_collisions_and_preserves_whitespace(spark, monkeypatch):
    def hash_by_length(words):
        return np.array([len(word) for word in words], np.uint64)

    monkeypatch.setattr(substring_dedup, "hash_each", hash_by_length)
    rows = [(1, "head\n\na bb ccc  tail\n"), (2, "x yy zzz"), (3, "a bb ccc")]
    actual = collect_rows(
        remove_repeats(create_df(spark, rows), window=3).orderBy("doc_id")
    )
    assert [row["text"] for row in actual] == ["head\n\ntail\n", "x yy zzz", ""]


def test_sample_corpus_digests_match_duckdb_reference(spark, sample):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{sample}/documents.parquet'")
        expected = conn.sql(queries_sql.REPEAT_FREE_DIGESTS).fetchall()
    assert sorted(queries.repeat_free_digests(spark, sample).collect()) == sorted(
        expected
    )
