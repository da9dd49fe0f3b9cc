"""Tests for spaced-seed search, using brute-force window alignment as the reference."""

from itertools import combinations

import pytest

from adresar.llm import queries
from adresar.llm.decontamination import SpacedSeeds, decontaminate, find_overlaps
from tests.llm import brute
from tests.llm.made_up import EDGE_CASE_TEXTS, TextGenerator, create_df
from tests.support import get_final_plan, collect_rows


def substitute_words(words, positions):
    return [f"other{n}" if n in positions else word for n, word in enumerate(words)]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        SpacedSeeds(masks=("111111",))


def test_tolerates_up_to_two_substitutions(spark):
    item = [f"word{n}" for n in range(13)]
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    texts = [" ".join(substitute_words(item, positions)) for positions in substitutions]
    benchmark = create_df(spark, [(7, " ".join(item))], "benchmark")
    overlaps_df = find_overlaps(create_df(spark, enumerate(texts)), benchmark)
    expected = {
        n: len(positions)
        for n, positions in enumerate(substitutions)
        if len(positions) < 3
    }
    assert {
        row["doc_id"]: row["substitutions"] for row in collect_rows(overlaps_df)
    } == expected
    plan = get_final_plan(overlaps_df)
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize("seeds", [SpacedSeeds(), SpacedSeeds(8, 1, ("11011",))])
def test_spans_cover_exactly_the_overlapping_tokens(spark, seeds):
    generator = TextGenerator(1)
    items = [generator.words(count) for count in (3, 7, 10, 13, 20, 40)]
    texts = list(EDGE_CASE_TEXTS)
    for item in items * 8:
        edited = substitute_words(
            item, generator.sample(range(40), generator.randint(0, 8))
        )
        prefix = generator.words(generator.randint(0, 5))
        excerpt = edited[generator.randint(0, 1) :]
        texts.append(", ".join(prefix + excerpt + generator.words(2)))
    items = [*(" ".join(item).lower() for item in items), None, ""]
    overlaps_df = find_overlaps(
        create_df(spark, enumerate(texts)),
        create_df(spark, enumerate(items), "benchmark"),
        seeds,
    )
    actual = {
        row["doc_id"]: {
            n for span in row["spans"] for n in range(span["start"], span["stop"])
        }
        for row in collect_rows(overlaps_df)
    }
    expected = {
        n: brute.find_overlapping_tokens(text, items, seeds)
        for n, text in enumerate(texts)
    }
    assert actual == {n: tokens for n, tokens in expected.items() if tokens} != {}


def test_drops_only_contaminated_rows_regardless_of_overlap_position(spark):
    generator = TextGenerator(2)
    item = generator.line(20)
    long_text = generator.line(100_000)
    rows = [
        (1, f"{long_text} {item}"),
        (2, long_text),
        (None, item),
        (None, "clean"),
        *[(3, None)] * 2,
    ]
    benchmark = create_df(spark, [(None, item), (4, item), (4, item)], "benchmark")
    clean_rows = collect_rows(
        decontaminate(create_df(spark, rows), benchmark).orderBy("doc_id")
    )
    assert [row["text"] for row in clean_rows] == ["clean", long_text, None, None]


def test_long_periodic_overlap_merges_into_one_span(spark):
    benchmark = create_df(spark, [(1, "la " * 30)], "benchmark")
    (row,) = collect_rows(
        find_overlaps(create_df(spark, [(1, "a b c " + "la " * 20_000)]), benchmark)
    )
    # The words "b" and "c" count as the two allowed substitutions.
    assert (row["n_tokens"], row["spans"]) == (20_002, [{"start": 1, "stop": 20_003}])


def test_finds_all_exact_matches_in_sample_corpus(spark, sample, sample_texts):
    items = spark.read.parquet(f"{sample}/benchmark.parquet").collect()
    exact_matches = {
        (n, i.item_id)
        for n, text in sample_texts.items()
        for i in items
        if i.text in text
    }
    rows = collect_rows(queries.benchmark_overlaps(spark, sample))
    actual = {(row["doc_id"], item_id) for row in rows for item_id in row["item_ids"]}
    assert (
        exact_matches
        and exact_matches <= actual
        and len(actual) < 1.5 * len(exact_matches)
    )
