"""Tests for nearest-neighbour search memory usage and edge cases."""

import pickle
import tracemalloc

import numpy as np

from adresar.llm.block_max import BlockMaxIndex, SparseVector


def make_multilingual_vectors(count):
    rng = np.random.default_rng(0)
    terms_per_row = (
        np.unique(rng.zipf(1.3, 60) % 1000) + 1000 * (n % 3) for n in range(count)
    )
    return [
        SparseVector(terms, rng.integers(1, 5, len(terms)).astype("f") / 4)
        for terms in terms_per_row
    ]


def test_worker_peak_memory_is_under_2500_bytes_per_indexed_row():
    vectors = make_multilingual_vectors(8192)
    pickled_index = pickle.dumps(BlockMaxIndex(vectors, 3000, block_rows=512))
    tracemalloc.start()
    try:
        assert (
            len(list(pickle.loads(pickled_index).nearest_each(vectors[:400], 15)))
            == 400
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 2500 * len(vectors)


def test_ties_break_by_lowest_row_index_regardless_of_grouping():
    vectors = make_multilingual_vectors(600)
    matrix = np.zeros((600, 3000))
    for row, (terms, weights) in zip(matrix, vectors):
        row[terms] = weights
    results = BlockMaxIndex(vectors, 3000, block_rows=64, long_lists=10).nearest_each(
        vectors, 9
    )
    for dot_products, (neighbours, scores) in zip(
        matrix @ matrix.T, results, strict=True
    ):
        assert list(neighbours) == list(np.argsort(-dot_products, kind="stable")[:9])
        assert list(scores) == list(dot_products[neighbours])


def test_empty_index_returns_no_neighbours():
    empty_vector = SparseVector(np.int32([]), np.float32([]))
    for vectors in ([], [empty_vector]):
        assert len(BlockMaxIndex(vectors, 0).nearest(empty_vector, 3)[0]) == 0
