"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index.

All posting lists are partitioned into the same row blocks and store their maximum weight per block
(Ding and Suel, "Faster top-k document retrieval using block-max indexes", 2011). This gives an
upper bound on each block's scores, so blocks that cannot reach the current top k are skipped.

A *cell* is the part of a posting list within one block. The densest cells of the longest lists
account for most of the postings a query reads. They are stored densely, so one matrix product
scores a block for a whole batch of queries. The remaining postings are cheaper to scan in full,
which also tightens the bounds.

Vectors are clustered by their frequent terms, which groups texts by language, for example. Rows in
a cluster share blocks, and queries in a cluster are batched. This only affects performance.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np

# Floating-point sums depend on summation order; this tolerance keeps ties from being pruned.
_ROUNDING_TOLERANCE = 1e-5
_LONG_LISTS = 320
_QUERIES_PER_BATCH = 96
_POSTINGS_PER_BATCH = 1 << 15
_KINDS, _KIND_TERMS, _KIND_ROWS = 6, 256, 2000

Neighbours = tuple[np.ndarray, np.ndarray]
TermLists = Sequence[np.ndarray]


class SparseVector(NamedTuple):
    """Distinct term ids and their positive weights."""

    terms: np.ndarray
    weights: np.ndarray


def _kth_largest(values: np.ndarray, k: int) -> np.ndarray:
    """Return the k-th largest value along the last axis, or 0 if there are fewer than k values."""
    if values.shape[-1] < k:
        return np.zeros(values.shape[:-1], values.dtype)
    return np.partition(values, -k)[..., -k]


def _top_k_thresholds(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the minimum positive score that could still tie for each query's top k."""
    return np.maximum(
        _kth_largest(scores, k) - _ROUNDING_TOLERANCE, np.finfo(np.float32).tiny
    )


def _find_densest_cells(
    blocks: list[TermLists], doc_freqs: np.ndarray, n: int
) -> list[np.ndarray]:
    """Select up to n cells with the most expected posting reads and return their terms per block.

    The estimate assumes that queries have the same term distribution as the indexed rows.
    """
    cells = []
    for block in blocks:
        terms, counts = np.unique(np.concatenate(block), return_counts=True)
        terms, counts = terms[counts > 1], counts[counts > 1]
        cells.append((terms, (counts * doc_freqs[terms]).astype(np.float32)))
    cutoff = _kth_largest(
        np.concatenate([np.float32([]), *(costs for _, costs in cells)]), n + 1
    )
    return [terms[costs > cutoff] for terms, costs in cells]


def _concat_slices(values: np.ndarray, slices: list[slice]) -> np.ndarray:
    """Concatenate many short slices of an array without creating an array for each slice."""
    return np.frombuffer(b"".join(map(values.data.__getitem__, slices)), values.dtype)


class _VectorClusters:
    """Spherical k-means clustering of vectors by which of the most frequent terms they contain."""

    def __init__(self, term_lists: TermLists, doc_freqs: np.ndarray):
        top_terms = np.argsort(-doc_freqs, kind="stable")[:_KIND_TERMS]
        self.places = np.full(len(doc_freqs), len(top_terms), np.int16)
        self.places[top_terms] = np.arange(len(top_terms))
        sample = term_lists[:: 1 + len(term_lists) // _KIND_ROWS]
        features = np.zeros((len(sample) + 1, len(top_terms) + 1), np.float32)
        for row, terms in enumerate(sample):
            features[row, self.places[terms]] = 1
        features[:, -1], labels = 0, np.arange(len(features)) * _KINDS // len(features)
        for _ in range(10):
            sums = features.T @ (labels[:, None] == np.arange(_KINDS))
            self.centres = sums / np.linalg.norm(sums, axis=0).clip(1)
            labels = (features @ self.centres).argmax(axis=1)

    def split(self, term_lists: TermLists) -> list[np.ndarray]:
        """Return the vector indices in each cluster, sorted by ascending term count."""
        feature_ids = (self.places[terms] for terms in term_lists)
        nearest = (
            self.centres[ids[ids < _KIND_TERMS]].sum(axis=0).argmax()
            for ids in feature_ids
        )
        order = np.argsort(list(map(len, term_lists)), kind="stable")
        labels = np.fromiter(nearest, int, len(term_lists))[order]
        return [order[labels == label] for label in range(_KINDS)]


class BlockMaxIndex:
    """Block-max index of sparse vectors, identified by their position in the input sequence.

    The dense cells use at most as much memory as `long_lists` dense posting lists would.
    """

    def __init__(
        self,
        vectors: Sequence[SparseVector],
        n_terms: int,
        block_rows: int = 32,
        long_lists: int = _LONG_LISTS,
    ):
        self._lay_out(
            [vector.terms for vector in vectors], n_terms, block_rows, long_lists
        )
        self.fill(vectors[row] for row in self.given_rows)

    @classmethod
    def laid_out(
        cls, term_lists: TermLists, n_terms: int, block_rows: int
    ) -> "BlockMaxIndex":
        """Create an empty index to `fill`, for when vectors and index do not both fit in memory."""
        index = cls.__new__(cls)
        index._lay_out(term_lists, n_terms, block_rows, _LONG_LISTS)
        return index

    def _lay_out(
        self, term_lists: TermLists, n_terms: int, block_rows: int, long_lists: int
    ) -> None:
        """Compute the row order, the dense cells and the sparse posting list offsets (`starts`)."""
        list_sizes = np.zeros(n_terms, np.int32)
        for terms in term_lists:
            list_sizes[terms] += 1
        self.kinds = _VectorClusters(term_lists, list_sizes)
        self.given_rows = np.concatenate(self.kinds.split(term_lists))
        blocks = list(batched((term_lists[row] for row in self.given_rows), block_rows))
        self.n_blocks, self.block_rows = len(blocks), block_rows
        dense_terms_by_block = _find_densest_cells(
            blocks, list_sizes, long_lists * len(blocks)
        )
        self.first_cells = np.cumsum([0, *map(len, dense_terms_by_block)])
        cell_terms = np.concatenate([np.int32([]), *dense_terms_by_block])
        dense_terms, self.cell_slots = np.unique(cell_terms, return_inverse=True)
        self.n_slots, self.slots = len(dense_terms), np.full(n_terms, -1, np.int32)
        self.slots[dense_terms] = np.arange(self.n_slots)
        self.cell_numbers = np.full((self.n_blocks, self.n_slots + 1), -1, np.int32)
        cell_blocks = np.arange(self.n_blocks).repeat(np.diff(self.first_cells))
        self.cell_numbers[cell_blocks, self.cell_slots] = np.arange(len(cell_terms))
        for block, block_terms in enumerate(blocks):
            terms = np.concatenate(block_terms)
            np.subtract.at(
                list_sizes, terms[self._cells_of(block, terms) >= 0], np.int32(1)
            )
        total = int(list_sizes.sum())
        self.starts = np.append(0, list_sizes).cumsum(
            dtype=np.int32 if total < 2**31 else np.int64
        )

    def fill(self, vectors: Iterable[SparseVector]) -> None:
        """Populate the index one block at a time. Vectors must be in `given_rows` order.

        Postings outside the dense cells are stored by term in `rows` and `weights`.
        """
        total = self.starts[-1]
        cursors = self.starts.copy()
        self.rows = np.empty(total, np.min_scalar_type(len(self.given_rows)))
        self.weights, self._packed = np.empty(total, np.float32), []
        for block, block_vectors in enumerate(batched(vectors, self.block_rows)):
            self._packed.append(self._pack_cells(block, block_vectors))
            for row, (terms, weights) in enumerate(
                block_vectors, block * self.block_rows
            ):
                is_sparse = self._cells_of(block, terms) < 0
                terms = terms[is_sparse]
                weights = weights[is_sparse]
                offsets = cursors[terms]
                self.rows[offsets], self.weights[offsets], cursors[terms] = (
                    row,
                    weights,
                    offsets + 1,
                )

    def _cells_of(self, block: int, terms: np.ndarray) -> np.ndarray:
        """Return each term's dense cell id in a block, or -1 if it has none there."""
        return self.cell_numbers[block][self.slots[terms]]

    def _pack_cells(
        self, block: int, vectors: Sequence[SparseVector]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pack a block's dense cells into a bitmap of non-zero entries and their weights."""
        start, stop = self.first_cells[block : block + 2]
        cells = np.zeros((stop - start, self.block_rows), np.float32)
        for row, (terms, weights) in enumerate(vectors):
            cell_ids = self._cells_of(block, terms)
            cells[cell_ids[cell_ids >= 0] - start, row] = weights[cell_ids >= 0]
        return np.packbits(cells > 0, axis=1), cells[cells > 0]

    @cached_property
    def cells(self) -> np.ndarray:
        """Weights indexed by dense cell and row, unpacked lazily in the process that uses them.

        The last cell is an all-zero sentinel for every cell that is not dense.
        """
        cells = np.zeros((self.first_cells[-1] + 1, self.block_rows), np.float32)
        for (start, stop), (bitmap, weights) in zip(
            pairwise(self.first_cells), self._packed
        ):
            cells[start:stop][
                np.unpackbits(bitmap, axis=1, count=self.block_rows) > 0
            ] = weights
        del self._packed
        return cells

    @cached_property
    def _maxima(self) -> np.ndarray:
        """Maximum weight of each dense cell, indexed by block and slot."""
        return self.cells.max(axis=1)[self.cell_numbers]

    def nearest(self, query: SparseVector, k: int) -> Neighbours:
        """Return the top k rows by positive dot product and their scores; lower rows win ties."""
        return next(self.nearest_each([query], k))

    def nearest_each(
        self, queries: Sequence[SparseVector], k: int
    ) -> Iterator[Neighbours]:
        """Return the `nearest` rows for each query. Results are independent of other queries."""
        shape = min(len(queries), _QUERIES_PER_BATCH), self.n_blocks, self.block_rows
        buffer, results = np.empty(shape, np.float32), {}
        for query_ids in filter(
            len, self.kinds.split([query.terms for query in queries])
        ):
            for batch_ids in np.array_split(
                query_ids, -(-len(query_ids) // _QUERIES_PER_BATCH)
            ):
                batch = [queries[query_id] for query_id in batch_ids]
                results.update(
                    zip(
                        batch_ids.tolist(), self._search(batch, k, buffer[: len(batch)])
                    )
                )
        return map(results.get, range(len(queries)))

    def _search(
        self, queries: Sequence[SparseVector], k: int, sparse_scores: np.ndarray
    ) -> Iterator[Neighbours]:
        """Search one batch. `sparse_scores` is a scratch buffer indexed by query, block and row."""
        query_weights = np.zeros((self.n_slots + 1, len(queries)), np.float32)
        best_scores = np.empty(sparse_scores.shape[:2], np.float32)
        dense_parts = []
        for query_id, query in enumerate(queries):
            slots = self.slots[query.terms]
            is_dense = slots >= 0
            slots = slots[is_dense]
            weights = query.weights[is_dense].astype(np.float32, copy=False)
            query_weights[slots, query_id] = weights
            dense_parts.append((slots, weights))
            self._read_sparse_lists(query, sparse_scores[query_id].reshape(-1))
            best_scores[query_id] = sparse_scores[query_id].max(axis=1)
        for query_id, rows in enumerate(
            self._finalists(query_weights, sparse_scores, best_scores, k)
        ):
            # Rescore the candidates, because rounding in a matrix product depends on its shape.
            (slots, weights), (blocks, offsets) = dense_parts[query_id], divmod(
                rows, self.block_rows
            )
            cell_ids = self.cell_numbers[blocks[:, None], slots].astype(np.intp)
            term_scores = (
                self.cells.take(cell_ids * self.block_rows + offsets[:, None]) * weights
            )
            scores = (
                term_scores.sum(axis=1, dtype=float)
                + sparse_scores[query_id, blocks, offsets]
            )
            rows = self.given_rows[rows]
            top_k = np.lexsort((rows, -scores))[:k]
            yield rows[top_k], scores[top_k]

    def _finalists(
        self,
        query_weights: np.ndarray,
        sparse_scores: np.ndarray,
        best_scores: np.ndarray,
        k: int,
    ) -> Iterator[np.ndarray]:
        """Yield each query's candidates: its top k rows and any within the rounding tolerance.

        `best_scores` starts as the maximum of `sparse_scores` per query and block. Blocks with the
        highest upper bounds are scored first; those that cannot reach any query's top k are skipped.
        """
        upper_bounds = best_scores + (self._maxima @ query_weights).T
        thresholds = _top_k_thresholds(best_scores, k)
        candidates = [(np.intp([]), np.intp([]), np.float32([]))]
        for step, block in enumerate(np.argsort(-upper_bounds.sum(axis=0)).tolist(), 1):
            if not (upper_bounds[:, block] >= thresholds).any():
                continue
            (block_scores,) = self._products(query_weights, [block])
            block_scores += sparse_scores[:, block]
            hits = np.flatnonzero(block_scores >= thresholds[:, None])
            if len(hits) > k * len(block_scores):
                thresholds = np.maximum(thresholds, _top_k_thresholds(block_scores, k))
                hits = np.flatnonzero(block_scores >= thresholds[:, None])
            (query_ids, offsets), scores = divmod(
                hits, self.block_rows
            ), block_scores.take(hits)
            candidates.append((query_ids, block * self.block_rows + offsets, scores))
            np.maximum.at(best_scores[:, block], query_ids, scores)
            if step % k == 0:
                thresholds = np.maximum(thresholds, _top_k_thresholds(best_scores, k))
        query_ids, rows, scores = map(np.concatenate, zip(*candidates))
        ends = np.bincount(query_ids, minlength=len(sparse_scores)).cumsum()
        for indices in np.split(query_ids.argsort(), ends[:-1]):
            yield rows[
                indices[scores[indices] >= _top_k_thresholds(scores[indices], k)]
            ]

    def _read_sparse_lists(self, query: SparseVector, scores: np.ndarray) -> None:
        """Fill `scores` with each row's dot product with the query over the sparse postings."""
        starts = self.starts[query.terms]
        stops = self.starts[query.terms + 1]
        sizes = stops - starts
        slices = list(map(slice, starts.tolist(), stops.tolist()))
        # Process a few posting lists at a time so they stay in the CPU cache.
        batch_starts = sizes.cumsum().searchsorted(
            np.arange(0, sizes.sum(), _POSTINGS_PER_BATCH)
        )
        scores.fill(0)
        for start, stop in pairwise([*batch_starts.tolist(), len(slices)]):
            term_scores = query.weights[start:stop].repeat(sizes[start:stop])
            term_scores *= _concat_slices(self.weights, slices[start:stop])
            np.add.at(
                scores,
                _concat_slices(self.rows, slices[start:stop]).astype(np.intp),
                term_scores,
            )

    def _products(
        self, query_weights: np.ndarray, blocks: Sequence[int]
    ) -> list[np.ndarray]:
        """Return each block's dot products over its dense cells, indexed by query and row."""

        def score_cells(span: slice) -> np.ndarray:
            weights = query_weights[self.cell_slots[span]]
            active_cells = np.flatnonzero(
                weights @ np.ones(weights.shape[1], np.float32)
            )
            if 2 * len(active_cells) < len(weights):
                return weights[active_cells].T @ self.cells[span][active_cells]
            return weights.T @ self.cells[span]

        return [
            score_cells(slice(*self.first_cells[block : block + 2])) for block in blocks
        ]
