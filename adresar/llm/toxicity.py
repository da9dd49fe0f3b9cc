"""k-nearest-neighbour toxicity scoring using exact TF-IDF cosine similarity to labelled examples.

Each word is a separate term; none are dropped or merged. Toxic words make up a small fraction of
even a toxic text, so each TF-IDF weight is also multiplied by the word's relevance frequency (Lan,
Tan, Su and Lu, 2009). This factor is 1 for words absent from all toxic examples and grows slowly.

The model is fitted on a bounded sample, so the broadcast index has at most `max_examples` vectors.
Document frequencies for the sample's vocabulary are computed over the whole corpus.
Out-of-vocabulary words match nothing, but count towards a vector's norm with document frequency 1.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrow_udf,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    log2,
    monotonically_increasing_id,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_128_digest

from adresar.llm.batches import map_values, release_unused_memory
from adresar.llm.block_max import BlockMaxIndex, Neighbours, SparseVector
from adresar.llm.corpus import text_or_empty, with_derived_columns
from adresar.llm.hashing import hash_each, compute_rolling_hashes
from adresar.llm.sharing import ZeroCopyBroadcast
from adresar.llm.word_counts import count_words
from adresar.sources.scratch import materialize, scratch_scope

MAX_EXAMPLES = 50_000
NUM_NEIGHBOURS = 15
TOXICITY_THRESHOLD = 0.5

_WORD_PATTERN = re.compile(r"\w+")
_MINHASH_SHINGLE_WORDS = 5
_BLOCK_ROWS = 512
_TERMS_PER_FETCH = 1 << 19
# Minimum relevance frequency for a word to be reported as evidence. Does not affect scores.
_EVIDENCE_RELEVANCE_THRESHOLD = 3
_ASSESSMENT_TYPE = """struct<score: double, terms: array<string>,
    neighbours: array<struct<example_id: bigint, similarity: double, toxic: boolean>>>"""
_VOTE_TYPE = "struct<vote: double, digest: binary, rows: array<int>, similarities: array<double>>"


def _words(text: str) -> list[str]:
    return _WORD_PATTERN.findall(text.lower())


def _compute_minhash(text: str) -> int:
    """Return the minimum shingle hash, shared by exact duplicates and most near-duplicates."""
    word_hashes = hash_each(map(str.encode, _words(text) or [""]))
    shingle_hashes = compute_rolling_hashes(
        word_hashes, min(_MINHASH_SHINGLE_WORDS, len(word_hashes))
    )
    return int(shingle_hashes.view(np.int64).min())


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Sample up to `max_examples` labels (doc_id, toxic) by hash and return (doc_id, text, toxic).

    Labels containing nulls are ignored. A document with several labels is toxic if any is toxic.
    Exact and near-duplicates with the same label are deduplicated so no text dominates the vote.
    """
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") != 0).alias("toxic")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = doc_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    hashed_texts = texts.withColumn(
        "family", map_values(_compute_minhash, "bigint", "text")
    )
    deduplicated = hashed_texts.groupBy("family", "toxic").agg(
        F.min(struct("text", "doc_id")).alias("one")
    )
    return materialize(deduplicated.select("one.doc_id", "one.text", "toxic"))


def _build_vocabulary(examples: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Return the examples' vocabulary, most common first, and each word's relevance frequency."""

    def get_distinct_words(texts: pa.Array) -> pa.Array:
        batch_words, word_indices, _, offsets = count_words(texts)
        return pa.ListArray.from_arrays(offsets, batch_words.take(word_indices))

    distinct_words = arrow_udf(get_distinct_words, "array<string>")("text")
    occurrences = examples.select("toxic", explode(distinct_words).alias("word"))
    odds = count_if("toxic") / greatest(count_if(~col("toxic")), lit(1))
    word_stats = occurrences.groupBy("word").agg(
        count("*").alias("n"), log2(2 + odds).alias("relevance")
    )
    vocabulary = materialize(word_stats).orderBy(desc("n"), "word").drop("n").toArrow()
    return vocabulary["word"].combine_chunks(), vocabulary[
        "relevance"
    ].to_numpy().astype(np.float32)


def _lookup_term_ids(batch_words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return the index of each distinct word in `vocabulary`, or -1 if it is absent."""
    # Build the hash table on the batch, which has far fewer distinct words than the vocabulary.
    batch_indices = pc.index_in(
        vocabulary,
        batch_words.cast(vocabulary.type),
        memory_pool=pa.system_memory_pool(),
    )
    term_ids = np.full(len(batch_words), -1, np.int32)
    term_ids[batch_indices.drop_null().to_numpy()] = np.flatnonzero(
        batch_indices.is_valid()
    )
    return term_ids


def _build_unit_vectors(
    texts: pa.Array, vocabulary: pa.Array, term_weights: np.ndarray
) -> list[SparseVector]:
    """Vectorize each text, L2-normalizing before out-of-vocabulary terms are dropped."""
    batch_words, word_indices, counts, offsets = count_words(texts)
    term_ids = _lookup_term_ids(batch_words, vocabulary)[word_indices]
    weights = (1 + np.log(counts, dtype=np.float32)) * term_weights[term_ids]

    def build_unit_vector(start: int, stop: int) -> SparseVector:
        # A fixed order keeps floating-point rounding independent of the rest of the batch.
        order = start + term_ids[start:stop].argsort()
        known_indices = order[term_ids[order] >= 0]
        norm = np.linalg.norm(np.sort(weights[start:stop]))
        return SparseVector(term_ids[known_indices], weights[known_indices] / norm)

    return [build_unit_vector(*span) for span in pairwise(offsets.tolist())]


def _compute_idf(docs: DataFrame, vocabulary: ZeroCopyBroadcast) -> np.ndarray:
    """Return each word's smoothed IDF over `docs`, plus a final out-of-vocabulary entry."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(len(vocabulary.value) + 1, np.int64)
        for batch in batches:
            batch_words, word_indices, *_ = count_words(batch[0])
            doc_counts[_lookup_term_ids(batch_words, vocabulary.value)] += np.bincount(
                word_indices
            )
        term_ids = np.flatnonzero(doc_counts[:-1])
        yield pa.record_batch([term_ids, doc_counts[term_ids]], ["term", "n"])

    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_doc_frequencies, "term long, n long"
    )
    term_ids, counts = partial_counts.groupBy("term").sum("n").toArrow().columns
    doc_frequencies = np.ones(len(vocabulary.value) + 1)
    doc_frequencies[term_ids.to_numpy()] = counts.to_numpy()
    return 1 + np.log((1 + max(docs.count(), 1)) / (1 + doc_frequencies))


def _vectorize_examples(
    examples: DataFrame, vocabulary: ZeroCopyBroadcast, term_weights: ZeroCopyBroadcast
) -> DataFrame:
    """Return each example's unit vector and a unique key as (doc_id, toxic, terms, weights, key)."""

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _build_unit_vectors(
                batch["text"], vocabulary.value, term_weights.value
            )
            term_ids = pa.array(
                [vector.terms for vector in vectors], pa.list_(pa.int32())
            )
            weights = pa.array(
                [vector.weights for vector in vectors], pa.list_(pa.float32())
            )
            labels = batch.select(["doc_id", "toxic"])
            yield labels.append_column("terms", term_ids).append_column(
                "weights", weights
            )

    output_schema = (
        "doc_id bigint, toxic boolean, terms array<int>, weights array<float>"
    )
    vectorized = examples.withColumn("doc_id", col("doc_id").cast("bigint")).mapInArrow(
        vectorize_batches, output_schema
    )
    return materialize(vectorized.withColumn("key", monotonically_increasing_id()))


def _iter_numpy_arrays(list_column: pa.ChunkedArray) -> Iterator[np.ndarray]:
    for chunk in list_column.chunks:
        yield from np.split(chunk.values.to_numpy(), chunk.offsets.to_numpy())[1:-1]


def _fetch_vector_arrays(
    vectors: DataFrame, metadata: pa.Table, *names: str
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the named array columns for each (key, size) row of `metadata`, in order.

    The vectors are split into partitions of about `_TERMS_PER_FETCH` terms, collected one at a time.
    """
    partition_ids = metadata["size"].to_numpy().cumsum() // _TERMS_PER_FETCH
    assignments = pa.table(
        {
            "key": metadata["key"],
            "place": np.arange(len(metadata)),
            "part": partition_ids,
        }
    )
    assigned_vectors = vectors.join(
        F.broadcast(vectors.sparkSession.createDataFrame(assignments)), "key"
    )
    partitioned = materialize(assigned_vectors.select("place", *names, "part"), "part")
    for partition_id in np.unique(partition_ids).tolist():
        partition = partitioned.where(col("part") == partition_id).toArrow()
        rows = list(zip(*(_iter_numpy_arrays(partition[name]) for name in names)))
        yield from map(rows.__getitem__, partition["place"].to_numpy().argsort())


def _index_examples(
    vectors: DataFrame, n_terms: int
) -> tuple[ZeroCopyBroadcast, np.ndarray, np.ndarray]:
    """Index the `_vectorize_examples` output and return the broadcast index, row ids and labels.

    The index is allocated from term ids alone. These are freed before it is filled, one partition
    at a time.
    """
    # Grouping examples into blocks by most common word and similar length tightens the bounds.
    sort_columns = "toxic", array_min("terms"), "size", "doc_id", "terms"
    sorted_vectors = vectors.withColumn("size", size("terms")).orderBy(*sort_columns)
    metadata = sorted_vectors.select("key", "size", "doc_id", "toxic").toArrow()
    release_unused_memory()
    term_lists = [
        term_ids for (term_ids,) in _fetch_vector_arrays(vectors, metadata, "terms")
    ]
    index = BlockMaxIndex.laid_out(term_lists, n_terms, _BLOCK_ROWS)
    del term_lists
    release_unused_memory()
    index.fill(
        starmap(
            SparseVector,
            _fetch_vector_arrays(
                vectors, metadata.take(index.given_rows), "terms", "weights"
            ),
        )
    )
    broadcast_index = ZeroCopyBroadcast(vectors.sparkSession, index)
    return broadcast_index, metadata["doc_id"].to_numpy(), metadata["toxic"].to_numpy()


def _hash_vector(vector: SparseVector) -> bytes:
    return xxh3_128_digest(b"".join(vector))


class _SearchCache:
    """Cached nearest-neighbour results (`rows`, `similarities`), keyed by vector `digest`."""

    def __init__(self, results: pa.Table):
        self._numbers = {
            digest: i for i, digest in enumerate(results["digest"].to_pylist())
        }
        self._bounds = np.append(
            0, pc.list_value_length(results["rows"]).to_numpy()
        ).cumsum()
        self._found = [
            pc.list_flatten(results[name]).to_numpy()
            for name in ("rows", "similarities")
        ]

    def nearest_each(
        self, index: BlockMaxIndex, vectors: list[SparseVector], k: int
    ) -> list[Neighbours]:
        """Return each vector's k nearest rows, searching the index once per distinct cache miss."""
        digests = list(map(_hash_vector, vectors))
        cache_misses = {
            digest: vector
            for digest, vector in zip(digests, vectors)
            if digest not in self._numbers
        }
        results = dict(
            zip(cache_misses, index.nearest_each(list(cache_misses.values()), k))
        )
        for digest in set(digests) - set(cache_misses):
            start, stop = self._bounds[self._numbers[digest] :][:2]
            results[digest] = tuple(column[start:stop][:k] for column in self._found)
        return list(map(results.get, digests))


def _weighted_toxic_vote(similarities: np.ndarray, toxic: np.ndarray) -> float:
    """Return the cosine-weighted toxic vote share, smoothed by adding 1 to the denominator."""
    return float(similarities @ toxic / (similarities.sum() + 1))


def _logistic(x: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(x / 2)) / 2


def _fit_platt_scaling(votes: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Fit the logistic slope and intercept that map votes to probabilities (Platt, 1999)."""
    if not toxic.any():
        return 0.0, -np.inf
    targets = np.where(
        toxic, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2)
    )
    features = np.column_stack([votes, np.ones(len(votes))])
    coefficients = np.zeros(2)
    ridge = 1e-3
    for _ in range(50):
        predictions = _logistic(features @ coefficients)
        hessian = features.T * (
            predictions * (1 - predictions)
        ) @ features + ridge * np.eye(2)
        coefficients -= np.linalg.solve(
            hessian, features.T @ (predictions - targets) + ridge * coefficients
        )
    return float(coefficients[0]), float(coefficients[1])


@dataclass(frozen=True)
class ToxicityModel:
    """An index of labelled examples and the calibration curve that maps votes to probabilities.

    The large fields are broadcast: `words` (indexed by term id), `term_weights`, `index` and
    `searches`, which caches results from fitting for reuse by the examples and their duplicates.
    """

    words: ZeroCopyBroadcast
    term_weights: ZeroCopyBroadcast
    index: ZeroCopyBroadcast
    searches: ZeroCopyBroadcast
    shown_terms: np.ndarray
    example_ids: np.ndarray
    toxic: np.ndarray
    neighbours: int
    curve: tuple[float, float]

    @property
    def terms(self) -> list[str]:
        """The vocabulary used to compare texts."""
        return self.words.value.to_pylist()

    def assess(self) -> Column:
        """Return a struct of each document's `score`, most relevant `terms` and `neighbours`."""
        (slope, intercept), result_type = self.curve, DataType.fromDDL(_ASSESSMENT_TYPE)

        def assess_document(
            term_ids: np.ndarray, rows: np.ndarray, similarities: np.ndarray
        ) -> tuple:
            score = _logistic(
                slope * _weighted_toxic_vote(similarities, self.toxic[rows]) + intercept
            )
            evidence = self.example_ids[rows], similarities, self.toxic[rows]
            words = sorted(self.words.value[term_id].as_py() for term_id in term_ids)
            return (
                float(score),
                words,
                list(zip(*(column.tolist() for column in evidence))),
            )

        def assess_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            release_unused_memory()
            evidence_mask = (
                np.bincount(self.shown_terms, minlength=len(self.words.value)) > 0
            )
            search_cache = self.searches.value
            index = self.index.value
            for texts in batches:
                vectors = _build_unit_vectors(
                    texts, self.words.value, self.term_weights.value
                )
                matches = zip(
                    vectors, search_cache.nearest_each(index, vectors, self.neighbours)
                )
                results = [
                    assess_document(term_ids[evidence_mask[term_ids]], *nearest)
                    for (term_ids, _), nearest in matches
                ]
                yield pa.array(results, to_arrow_type(result_type))
            release_unused_memory()

        return arrow_udf(assess_partition, result_type)(text_or_empty())


def fit_model(
    docs: DataFrame,
    examples: DataFrame,
    n_neighbours: int = NUM_NEIGHBOURS,
    by_relevance: bool = True,
) -> ToxicityModel:
    """Fit a model on `sample_labelled_examples` output, using document frequencies from `docs`.

    The calibration curve is fitted on leave-one-out votes. If there are no toxic examples, every
    score is 0. If `by_relevance` is false, plain TF-IDF weights are used.
    """
    broadcast = partial(ZeroCopyBroadcast, docs.sparkSession)
    words, relevance = _build_vocabulary(examples)
    vocabulary = broadcast(words)
    relevance_factors = np.append(relevance, 1) if by_relevance else 1
    term_weights = broadcast(
        (_compute_idf(docs, vocabulary) * relevance_factors).astype(np.float32)
    )
    with scratch_scope(docs.sparkSession):
        example_vectors = _vectorize_examples(examples, vocabulary, term_weights)
        index, example_ids, toxic = _index_examples(example_vectors, len(words))
    release_unused_memory()

    def compute_leave_one_out_votes(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        def compute_vote(
            doc_id: int, vector: SparseVector, nearest: Neighbours
        ) -> tuple:
            rows, similarities = nearest
            other_indices = np.flatnonzero(example_ids[rows] != doc_id)[:n_neighbours]
            toxic_share = _weighted_toxic_vote(
                similarities[other_indices], toxic[rows[other_indices]]
            )
            return (
                toxic_share,
                _hash_vector(vector),
                rows.astype(np.int32),
                similarities,
            )

        release_unused_memory()
        for doc_ids, texts in batches:
            vectors = _build_unit_vectors(texts, vocabulary.value, term_weights.value)
            nearest = index.value.nearest_each(vectors, n_neighbours + 1)
            votes = list(map(compute_vote, doc_ids.to_pylist(), vectors, nearest))
            yield pa.array(votes, to_arrow_type(vote_type))

    vote_type = DataType.fromDDL(_VOTE_TYPE)
    vote = arrow_udf(compute_leave_one_out_votes, vote_type)(
        col("doc_id").cast("bigint"), "text"
    )
    vote_table = (
        examples.select(vote.alias("own"), "toxic").select("own.*", "toxic").toArrow()
    )
    vote_table = vote_table.sort_by([("vote", "ascending"), ("toxic", "ascending")])
    calibration = _fit_platt_scaling(
        vote_table["vote"].to_numpy(), vote_table["toxic"].to_numpy()
    )
    search_cache = broadcast(_SearchCache(vote_table))
    del words, vote_table
    release_unused_memory()
    evidence_terms = np.flatnonzero(relevance >= _EVIDENCE_RELEVANCE_THRESHOLD)
    return ToxicityModel(
        vocabulary,
        term_weights,
        index,
        search_cache,
        evidence_terms,
        example_ids,
        toxic,
        n_neighbours,
        calibration,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the toxicity probability `score`, with `terms` and `neighbours` as supporting evidence.

    The score depends only on the text. A text that shares no words with any example, such as a null
    or empty text, has no neighbours and gets a toxic vote of 0. Ties between equally similar
    examples are broken deterministically.
    """
    names = "score", "terms", "neighbours"
    return with_derived_columns(
        docs, model.assess(), lambda result: {name: result[name] for name in names}
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged."""
    return docs.where(model.assess()["score"] < threshold)
