"""Tests comparing block-max search with brute force, and toxicity scores with held-out labels."""

import re
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from adresar.llm import queries, toxicity
from adresar.llm.block_max import BlockMaxIndex, SparseVector
from adresar.llm.toxicity import (
    drop_toxic,
    fit_model,
    sample_labelled_examples,
    score_toxicity,
)
from adresar.llm.word_counts import count_words
from tests.llm.made_up import TOXIC_WORDS, EDGE_CASE_TEXTS, TextGenerator, create_df
from tests.support import get_data_dir, collect_rows


def sparse(row):
    return SparseVector(np.flatnonzero(row), row[row > 0])


@pytest.mark.parametrize("k", [1, 7, 2000])
def test_index_returns_exact_top_k_with_ties_in_row_order(k):
    rng = np.random.default_rng(k)
    matrix = rng.integers(1, 4, (1100, 40)) * (rng.random((1100, 40)) < 0.1) / 4
    index = BlockMaxIndex([sparse(row) for row in matrix[100:]], 40, block_rows=8)
    for query in matrix[:100]:
        dot_products = matrix[100:] @ query
        expected = sorted(
            np.flatnonzero(dot_products), key=lambda row: (-dot_products[row], row)
        )[:k]
        neighbours, scores = index.nearest(sparse(query), k)
        assert list(neighbours) == expected and list(scores) == list(
            dot_products[expected]
        )


@pytest.mark.parametrize("long_lists", [0, 12])
def test_short_posting_lists_and_batching_do_not_change_results(long_lists):
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 4, (900, 40)) * (rng.random((900, 40)) < 0.1) / 4
    vectors = list(map(sparse, matrix))
    results = BlockMaxIndex(vectors, 40, 8, long_lists).nearest_each(vectors, 7)
    for dot_products, (neighbours, _) in zip(matrix @ matrix.T, results, strict=True):
        assert (
            list(neighbours)
            == sorted(np.flatnonzero(dot_products), key=lambda row: -dot_products[row])[
                :7
            ]
        )


def test_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = BlockMaxIndex(
        [sparse(np.array([weight / 8])) for weight in range(1, 3201)], 1
    )
    scanned_blocks = []
    original_products = index._products
    monkeypatch.setattr(
        index,
        "_products",
        lambda q, b: scanned_blocks.extend(b) or original_products(q, b),
    )
    assert list(index.nearest(sparse(np.ones(1)), 2)[0]) == [3199, 3198]
    assert len(scanned_blocks) < index.n_blocks / 10


def tokenize_words(text):
    return re.findall(r"\w+", (text or "").lower())


@pytest.mark.parametrize(
    "texts", [[], [""], [", "], ["İs ΟΔΟΣ a_b½ A_B½ 𝒜x", "é—É…é"], EDGE_CASE_TEXTS]
)
def test_batched_word_counts_match_per_text_counts(texts):
    vocabulary, word_ids, counts, offsets = count_words(
        pa.array(texts, pa.string()).fill_null("")
    )
    actual = list(zip(vocabulary.take(word_ids).to_pylist(), counts))
    for text, start, stop in zip(texts, offsets[:-1], offsets[1:], strict=True):
        assert sorted(actual[start:stop]) == sorted(
            Counter(tokenize_words(text)).items()
        )


def test_tokenization_matches_regex_for_all_unicode_characters():
    text = " ".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    assert set(count_words(pa.array([text])).spellings.to_pylist()) == set(
        tokenize_words(text)
    )


def make_training_texts():
    generator = TextGenerator(1)
    return [
        generator.insulting() if n % 5 == 0 else generator.text() for n in range(300)
    ]


@pytest.fixture(scope="module")
def trained(spark):
    """Fit a model on the training texts plus 40 copies of a toxic text with mostly benign words."""
    texts = make_training_texts()
    labels = [(n, int(n % 5 == 0 or n >= 300)) for n in range(340)] + [
        (1, None),
        (None, 1),
        (0, 1),
    ]
    docs = create_df(
        spark, enumerate(texts + [f"{texts[0]} harmless"] * 40 + EDGE_CASE_TEXTS)
    )
    return fit_model(
        docs, sample_labelled_examples(docs, create_df(spark, labels, "labels"))
    )


def test_only_toxic_words_become_evidence_terms(trained):
    terms = trained.terms
    assert sorted(terms) == sorted(set(tokenize_words(" ".join(make_training_texts()))))
    assert {terms[term_id] for term_id in trained.shown_terms} == set(TOXIC_WORDS)


@pytest.mark.parametrize("by_relevance", [False, True])
def test_neighbours_are_ranked_by_cosine_similarity_over_all_words(spark, by_relevance):
    texts = make_training_texts()[:200]
    is_toxic = np.arange(150) % 5 == 0
    docs = create_df(spark, enumerate(texts))
    labels = enumerate(map(int, is_toxic))
    examples = sample_labelled_examples(docs, create_df(spark, labels, "labels"))
    word_counters = [Counter(tokenize_words(text)) for text in texts]
    vocabulary = sorted(set().union(*word_counters))
    counts = np.array(
        [[counter[word] for word in vocabulary] for counter in word_counters]
    )
    in_doc, in_example = counts > 0, counts[:150] > 0
    idf = 1 + np.log(
        201 / (1 + np.where(in_example.any(axis=0), in_doc.sum(axis=0), 1))
    )
    relevance = np.log2(
        2 + in_example[is_toxic].sum(axis=0) / in_example[~is_toxic].sum(axis=0).clip(1)
    )
    vectors = in_doc * (1 + np.log(counts.clip(1))) * idf * relevance**by_relevance
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    for row in collect_rows(
        score_toxicity(docs, fit_model(docs, examples, by_relevance=by_relevance))
    ):
        cosines = vectors[:150] @ vectors[row["doc_id"]]
        ids, similarities, _ = zip(
            *(neighbour.values() for neighbour in row["neighbours"])
        )
        assert similarities == pytest.approx(np.sort(cosines)[::-1][:15], abs=1e-5)
        assert similarities == pytest.approx(cosines[list(ids)], abs=1e-5)


def test_unseen_texts_are_scored_with_evidence(spark, trained):
    generator = TextGenerator(2)
    toxic_texts = [
        generator.insulting(),
        f"{generator.line(50_000)} {' '.join(TOXIC_WORDS * 200)}",
    ]
    docs = create_df(
        spark,
        [
            (None, text)
            for text in [*toxic_texts, *toxic_texts, generator.text(), *EDGE_CASE_TEXTS]
        ],
    )
    example_words = [set(tokenize_words(text)) for text in make_training_texts()]
    for row in collect_rows(score_toxicity(docs, trained)):
        if row["text"] in toxic_texts:
            similarities = [neighbour["similarity"] for neighbour in row["neighbours"]]
            assert row["score"] > 0.9 and set(row["terms"]) <= set(TOXIC_WORDS)
            assert len(similarities) == 15 and similarities == sorted(
                similarities, reverse=True
            )
        else:
            n_candidates = sum(
                not words.isdisjoint(tokenize_words(row["text"]))
                for words in example_words
            )
            assert 0 <= row["score"] < 0.05 and len(row["neighbours"]) == min(
                n_candidates, 15
            )
    assert drop_toxic(docs, trained).count() == 1 + len(EDGE_CASE_TEXTS)


def test_reuses_search_results_for_training_examples_and_duplicates(trained):
    texts = pa.array([*make_training_texts()[1:], *[TextGenerator(9).text()] * 2])
    index = trained.index.value
    vectors = toxicity._build_unit_vectors(
        texts, trained.words.value, trained.term_weights.value
    )
    index_spy = Mock(wraps=index)
    results = trained.searches.value.nearest_each(index_spy, vectors, 15)
    assert len(index_spy.nearest_each.call_args.args[0]) == 1
    np.testing.assert_equal(results, [index.nearest(vector, 15) for vector in vectors])


def test_sample_size_is_capped_and_empty_labels_drop_no_rows(spark):
    docs = create_df(spark, [(n, TextGenerator(n).text()) for n in range(30)])
    labels = create_df(spark, [(n, n % 2) for n in range(30)], "labels")
    assert sample_labelled_examples(docs, labels, max_examples=10).count() == 10
    assert (
        drop_toxic(
            docs, fit_model(docs, sample_labelled_examples(docs, labels.limit(0)))
        ).count()
        == 30
    )


def test_held_out_labels_are_predicted_with_calibrated_scores(spark):
    corpus_dir = get_data_dir("sf0.1")
    labels = spark.read.parquet(f"{corpus_dir}/labels.parquet")
    held_out_df = (
        queries.toxicity_scores(spark, corpus_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    score, predicted, is_toxic = np.array(
        held_out_df.select("score", "predicted", "toxic").collect()
    ).T
    assert (
        predicted @ is_toxic > 0.95 * predicted.sum()
        and predicted @ is_toxic > 0.85 * is_toxic.sum()
    )
    assert (
        np.mean((score - is_toxic) ** 2) < 0.02
        and abs(score.mean() - is_toxic.mean()) < 0.02
    )
