"""Tests for driver memory usage when fitting and broadcasting a model."""

import platform
import re
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from adresar.llm import toxicity
from adresar.llm.batches import release_unused_memory
from adresar.llm.block_max import BlockMaxIndex
from adresar.llm.sharing import ZeroCopyBroadcast
from tests.llm.made_up import EDGE_CASE_TEXTS, TextGenerator, create_df


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def get_rss_bytes():
    return 1024 * int(
        re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
    )


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="other allocators cannot be trimmed"
)
def test_fragmented_free_memory_is_released_to_os():
    arrays = [np.ones(1 << 16, np.uint8) for _ in range(1600)]
    rss_before = get_rss_bytes()
    arrays = arrays[49::50]
    release_unused_memory()
    assert rss_before - get_rss_bytes() > 80 << 20


def test_broadcast_does_not_copy_arrays(spark):
    numbers = np.arange(4 << 20)
    broadcast, peak = measure_peak_memory(lambda: ZeroCopyBroadcast(spark, numbers))
    assert peak < numbers.nbytes / 10 and np.array_equal(broadcast.value, numbers)


def test_fit_does_not_hold_all_vectors_and_index_in_memory_together(spark):
    n_texts, n_words = 6000, 1000
    # Synthetic data: each text is a sequence of distinct numbers.
    words_expr = f"transform(sequence(1, {n_words}), n -> string((id * 37 + n) % 3000))"
    docs = spark.range(n_texts).selectExpr(
        "id AS doc_id", f"array_join({words_expr}, ' ') AS text"
    )
    examples = docs.withColumn("toxic", col("doc_id") % 5 == 0)
    model, peak = measure_peak_memory(lambda: toxicity.fit_model(docs, examples))
    assert len(model.example_ids) == n_texts
    # Each word in an example takes 8 bytes in its vector and about 6 bytes in the index.
    assert peak < 11 * n_texts * n_words


def test_batched_index_build_matches_single_pass_build(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "_BLOCK_ROWS", 16)
    monkeypatch.setattr(toxicity, "_TERMS_PER_FETCH", 700)
    texts = [
        *(TextGenerator(n).text() for n in range(60)),
        *(text or "" for text in EDGE_CASE_TEXTS),
    ]
    docs = create_df(spark, enumerate(texts))
    model = toxicity.fit_model(docs, docs.withColumn("toxic", col("doc_id") % 5 == 0))
    ordered_texts = pa.array(texts).take(model.example_ids)
    words = model.words.value
    vectors = toxicity._build_unit_vectors(
        ordered_texts, words, model.term_weights.value
    )
    expected = BlockMaxIndex(vectors, len(words), 16)
    assert sorted(model.example_ids) == list(range(len(texts)))
    assert sum(len(vector.terms) for vector in vectors) > 2 * 700
    for name in ("given_rows", "starts", "rows", "weights", "cells"):
        np.testing.assert_equal(
            getattr(model.index.value, name), getattr(expected, name)
        )
