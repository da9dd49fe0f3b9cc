"""Tests for Python worker count and per-worker memory usage in the corpus stages."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from adresar.llm.sharing import ZeroCopyBroadcast
from adresar.llm.toxicity import fit_model, sample_labelled_examples
from tests.llm.made_up import TextGenerator, create_df
from tests.support import get_final_plan


def run_in_worker(spark, func):
    return spark.sparkContext.parallelize([0], 1).map(lambda _: func()).collect()[0]


def test_worker_does_not_copy_broadcast_arrays(spark):
    broadcast = ZeroCopyBroadcast(
        spark, (np.int8([1, 2, 3]), np.arange(10**6), pa.array(range(10**6)))
    )
    assert len(broadcast.value) == 3

    def read_broadcast():
        # Trigger Arrow's lazy imports before memory tracing starts.
        pa.array([0])
        tracemalloc.start()
        _, numpy_array, arrow_array = broadcast.value
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return (
            peak < 100_000,
            numpy_array.flags.aligned,
            np.array_equal(numpy_array, arrow_array),
        )

    assert run_in_worker(spark, read_broadcast) == (True, True, True)


@pytest.mark.parametrize("mapped", [True, False])
def test_small_and_empty_values_round_trip_with_or_without_mmap(spark, mapped):
    broadcast = ZeroCopyBroadcast(
        spark, [np.float32([]), np.eye(2).T, pa.array(["ä", None]), "text"]
    )
    if not mapped:
        assert broadcast._broadcast.value
        broadcast._broadcast._path = None
    empty, matrix, words, text = broadcast.value
    assert (empty.size, matrix.tolist()) == (0, [[1, 0], [0, 1]])
    assert (words.to_pylist(), text) == (["ä", None], "text")


def test_workers_share_toxicity_model_postings(spark):
    docs = create_df(spark, [(n, TextGenerator(n).text()) for n in range(30)])
    labels = create_df(spark, [(n, n % 2) for n in range(30)], "labels")
    index = fit_model(docs, sample_labelled_examples(docs, labels)).index
    assert not run_in_worker(spark, lambda: index.value.weights.flags.writeable)


def test_encoding_and_decoding_run_in_separate_tasks(spark):
    plan = get_final_plan(
        corpus_pipeline.encode_tokens(spark, create_df(spark, [(1, "a text")]), "")
    )
    assert "ArrowEvalPython" in plan and "MapInArrow" not in plan
