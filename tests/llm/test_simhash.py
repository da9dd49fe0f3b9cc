"""Tests for SimHash and both near-duplicate searches, using brute force as the reference."""

import random
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import asc_nulls_first

from adresar.llm import queries
from adresar.llm.fingerprints import (
    find_close_pairs,
    compute_fingerprint,
    with_class_ids,
)
from adresar.llm.hamming import hamming_similarity
from adresar.llm.hashing import simhash_from_hashes
from adresar.llm.near_dedup import (
    drop_near_duplicates,
    group_near_duplicates,
    find_trie_links,
)
from tests.llm import brute
from tests.llm.made_up import EDGE_CASE_TEXTS, TextGenerator, create_df
from tests.support import configured, collect_rows

SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}


def make_clustered_fingerprints():
    """Generate sparse fingerprint clusters plus one dense cluster with a third of the values."""
    rng = random.Random(1)

    def flip_bits(centre, bits, max_flips):
        value = centre ^ sum(
            1 << bit for bit in rng.sample(bits, rng.randint(0, max_flips))
        )
        return value - (value >> 63 << 64)

    centres = [0, brute.UINT64_MASK, *(rng.getrandbits(64) for _ in range(150))]
    sparse_clusters = [
        flip_bits(centre, range(64), 4) for centre in centres for _ in range(4)
    ]
    return sparse_clusters + [
        flip_bits(centres[2], range(0, 64, 3), 7) for _ in range(300)
    ]


@pytest.fixture
def prints(spark):
    rows = [*enumerate(make_clustered_fingerprints()), (-1, None)]
    return spark.createDataFrame(rows, "doc_id long, fingerprint long")


def test_simhash_bits_use_weighted_majority_with_ties_as_zero():
    hashes = np.array([0b011, 0b110, 1 << 63], np.uint64)
    assert simhash_from_hashes(hashes[:2]) == 0b010
    assert simhash_from_hashes(hashes, np.array([3.0, 1.0, 1.0])) == 0b011
    assert simhash_from_hashes(hashes, np.array([1.0, 1.0, 3.0])) == -(1 << 63)


@pytest.mark.parametrize(("radius", "bucket_rows"), [(0, 2048), (3, 2048), (3, 40)])
def test_block_table_pairs_match_brute_force(spark, prints, radius, bucket_rows):
    with configured(spark, SMALL_BATCH_CONF):
        actual = collect_rows(find_close_pairs(prints, radius, bucket_rows))
    expected = sorted(
        brute.find_pairs_within_radius(make_clustered_fingerprints(), radius)
    )
    assert sorted((row["a"], row["b"]) for row in actual) == expected
    assert all(
        row["distance"] == brute.hamming_distance(row["a"], row["b"]) for row in actual
    )


def test_class_ids_match_connected_components_of_close_pairs(prints):
    actual = {
        row["doc_id"]: row["class_id"] for row in collect_rows(with_class_ids(prints))
    }
    assert actual == brute.cluster_fingerprints(
        dict(enumerate(make_clustered_fingerprints())), 3
    ) | {-1: None}


@pytest.mark.parametrize(
    ("distance", "node_rows"), [(0, 8192), (4, 8192), (4, 30), (6, 100)]
)
def test_trie_connected_components_match_brute_force(
    spark, prints, distance, node_rows
):
    with configured(spark, SMALL_BATCH_CONF):
        edges = [
            (row["a"], row["b"])
            for row in collect_rows(find_trie_links(prints, distance, node_rows))
        ]
    fingerprints = make_clustered_fingerprints()
    expected = brute.label_connected_components(
        fingerprints, brute.find_pairs_within_radius(fingerprints, distance)
    )
    assert brute.label_connected_components(fingerprints, edges) == expected


def test_similarity_decreases_as_more_words_are_replaced(spark):
    generator, rows = TextGenerator(2), []
    for n_replaced in (0, 10, 100, 200) * 10:
        words = generator.words(200)
        edited = generator.words(n_replaced) + words[n_replaced:]
        rows.append((n_replaced, " ".join(words), "\n".join(edited)))
    pairs_df = spark.createDataFrame(rows, "replaced int, a string, b string")
    scores = pairs_df.select(
        "replaced",
        hamming_similarity(compute_fingerprint("a"), compute_fingerprint("b")),
    ).collect()
    identical, similar, half_replaced, unrelated = (
        mean(x for n, x in scores if n == count) for count in (0, 10, 100, 200)
    )
    assert (
        identical == 1
        and similar > 0.85
        and similar > half_replaced > 0.6 > unrelated > 0.4
    )


def test_only_blank_texts_have_zero_fingerprint(spark):
    fingerprints_df = (
        create_df(spark, enumerate(EDGE_CASE_TEXTS))
        .orderBy("doc_id")
        .select(compute_fingerprint("text"))
    )
    assert [value == 0 for (value,) in fingerprints_df.collect()] == [
        not brute.words(t) for t in EDGE_CASE_TEXTS
    ]


def test_shingle_fingerprints_match_reference_on_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "A b c d e",
        "a a a a a a b",
        TextGenerator(3).line(20_000),
    ]
    actual = collect_rows(
        group_near_duplicates(create_df(spark, enumerate(texts))).orderBy("doc_id")
    )
    assert [row["fingerprint"] & brute.UINT64_MASK for row in actual] == list(
        map(brute.simhash, texts)
    )
    assert [row["component_id"] for row in actual[:4]] == [0, 0, 0, 3]


def test_keeps_one_doc_id_per_near_duplicate_group(spark):
    long_text = TextGenerator(4).line(5000)
    other_text = TextGenerator(5).text()
    rows = [
        (3, long_text),
        (2, f"{long_text} more"),
        (7, other_text),
        (7, other_text),
        (9, other_text),
    ]
    rows += [(None, ""), (1, None)]
    deduplicated_df = drop_near_duplicates(create_df(spark, rows)).orderBy(
        asc_nulls_first("doc_id")
    )
    assert [row["doc_id"] for row in collect_rows(deduplicated_df)] == [None, 2, 7, 7]


def test_sample_corpus_groups_match_brute_force(spark, sample, sample_texts):
    fingerprints = {
        doc_id: brute.simhash(text) for doc_id, text in sample_texts.items()
    }
    class_ids = brute.cluster_fingerprints(fingerprints, 4)
    actual = queries.near_duplicate_groups(spark, sample).collect()
    assert sorted(actual) == [
        (n, f"{fingerprints[n]:016x}", class_ids[n]) for n in sorted(fingerprints)
    ]
