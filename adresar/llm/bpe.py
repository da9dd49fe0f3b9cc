"""Byte-level byte-pair encoding (BPE) and decoding for texts of any length.

Texts are split into overlapping chunks, which are pre-tokenised in parallel. A chunk that starts
inside a pre-token is split incorrectly at first, but agrees with the previous chunk from their
first shared boundary (the `seam` column) onwards. Chunks are reassembled into segments between
these boundaries, and the segments are encoded in parallel. Chunks with no shared boundary, inside
a pre-token longer than the overlap, are merged. Single-chunk texts are encoded without a shuffle.

Texts are encoded in batches: tiktoken encodes a batch's distinct words in one call, and Arrow
assembles their ids. This avoids per-word Python overhead, regardless of word cardinality.
"""

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    element_at,
    explode,
    first,
    flatten,
    get,
    lag,
    lead,
    left,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
)

from adresar.functions.values import let
from adresar.llm.batches import map_values, release_unused_memory
from adresar.llm.corpus import document_key, text_or_empty
from adresar.llm.pre_tokens import Splitter, split_before_spaces, make_splitter
from adresar.sources.location import Location

# GPT-2 pre-tokenisation pattern: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARS = 32768
OVERLAP_CHARS = 256

# Maximum pattern lookahead past a pre-token. Boundaries closer to a chunk's end are unreliable.
_LOOKAHEAD_CHARS = 4
# tiktoken's regex engine overflows its stack on a pre-token of about a million characters.
_SAFE_BYTES = 1 << 17
_BATCH_BYTES, _ROW_BYTES = 10 << 20, 64
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
# Reverse search for a position where `SPLIT_PATTERN` starts a pre-token, whatever precedes it.
_LAST_WORD_START = regex.compile(r"(?r) \S")


@dataclass(frozen=True)
class Vocabulary:
    """Token ranks, which also serve as token ids, and the pre-tokenisation pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary has a token for each single byte")


def read_vocabulary(
    spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Load a rank file in which each line holds a Base64-encoded token, a space and its rank."""
    lines = (
        line.rpartition(" ") for line in Location(spark, path).read_text().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines if rank}
    return Vocabulary(ranks, pattern)


class _Encoder:
    """Encodes batches of texts that start and end on pre-token boundaries."""

    def __init__(self, vocabulary: Vocabulary, split: Splitter):
        self.vocabulary = vocabulary
        self.split = split

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        ranks = self.vocabulary.ranks
        return tiktoken.Encoding(
            "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def whole(self) -> tiktoken.Encoding:
        """Encoding that pre-tokenises a text and applies BPE merges to each pre-token."""
        return self._encoding(self.vocabulary.pattern)

    @cached_property
    def merger(self) -> tiktoken.Encoding:
        """Encoding that treats its input as one pre-token and only applies BPE merges."""
        return self._encoding("(?s).+")

    @cached_property
    def sizes(self) -> np.ndarray:
        """Token lengths in bytes, indexed by token id."""
        ranks = self.vocabulary.ranks
        sizes = np.zeros(max(ranks.values()) + 1, np.int32)
        sizes[list(ranks.values())] = list(map(len, ranks))
        return sizes

    def __call__(self, texts: pa.Array, lookaheads: pa.Array) -> pa.Array:
        """Return each text's token ids, using its lookahead as context for pre-tokenisation."""
        texts = pc.binary_join_element_wise(
            texts, lookaheads, pa.scalar("", texts.type)
        )
        if self.vocabulary.pattern == SPLIT_PATTERN:
            ids = self._by_words(split_before_spaces(texts.cast(pa.large_string())))
        else:
            ids = map(self._by_pieces, texts.to_pylist())
        lookahead_sizes = pc.binary_length(lookaheads).to_pylist()
        return pa.array(list(map(self._without, ids, lookahead_sizes)), _TOKEN_IDS_TYPE)

    def _by_pieces(self, text: str) -> np.ndarray:
        pre_token_ids = map(self.merger.encode_ordinary, self.split(text))
        return np.fromiter(chain.from_iterable(pre_token_ids), np.int32)

    def _by_words(self, texts: pa.LargeListArray) -> list[np.ndarray]:
        dict_array = texts.values.dictionary_encode()
        words = dict_array.dictionary
        # Words that start at a split point are safe to concatenate; a text's first word may not be.
        at_boundary = pc.match_substring_regex(
            words, r"^ [^\x00-\x20\x85\p{Z}]"
        ).to_numpy(False)
        batchable = at_boundary & (pc.binary_length(words).to_numpy() <= _SAFE_BYTES)
        fallback_ids = pa.array(
            list(map(self._by_pieces, words.filter(~batchable).to_pylist())),
            _TOKEN_IDS_TYPE,
        )
        encoded = pa.concat_arrays(
            [self._in_one_call(words.filter(batchable)), fallback_ids]
        )
        indices = (
            np.where(
                batchable, batchable.cumsum(), batchable.sum() + (~batchable).cumsum()
            )
            - 1
        )
        word_tokens = encoded.take(indices).take(dict_array.indices)
        ids = word_tokens.values.to_numpy()
        bounds = word_tokens.offsets.take(texts.offsets).to_pylist()
        return [ids[start:stop] for start, stop in pairwise(bounds)]

    def _in_one_call(self, words: pa.Array) -> pa.Array:
        """Encode the concatenated words in one call, then split the token ids by word."""
        text = "".join(words.to_numpy(False))
        ids = self.whole.encode_to_numpy(text, disallowed_special=()).astype(np.int32)
        byte_offsets = np.append(0, pc.binary_length(words).to_numpy().cumsum())
        token_offsets = np.searchsorted(self.sizes[ids].cumsum(), byte_offsets, "right")
        return pa.ListArray.from_arrays(token_offsets, ids)

    def _without(self, ids: np.ndarray, n_bytes: int) -> np.ndarray:
        """Drop the trailing token ids that cover the last `n_bytes` bytes."""
        while n_bytes > 0:
            n_bytes = n_bytes - self.sizes[ids[-1]]
            ids = ids[:-1]
        return ids


def _rebatch_by_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about `_BATCH_BYTES` of text."""
    pending, size = [], 0
    for batch in batches:
        while len(batch):
            cum_sizes = size + pc.binary_length(batch["text"]).to_numpy().cumsum()
            cum_sizes += _ROW_BYTES * np.arange(1, len(batch) + 1)
            n_rows = min(np.searchsorted(cum_sizes, _BATCH_BYTES) + 1, len(batch))
            pending = [*pending, batch[:n_rows]]
            size = cum_sizes[n_rows - 1]
            batch = batch[n_rows:]
            if size >= _BATCH_BYTES:
                yield pa.concat_batches(pending)
                pending, size = [], 0
    if pending:
        yield pa.concat_batches(pending)


def _with_token_ids(segments: DataFrame, encoder: _Encoder) -> DataFrame:
    """Replace the `text` and `lookahead` columns with `token_ids`."""
    passthrough = segments.drop("text", "lookahead")
    columns = passthrough.columns
    schema = f"{passthrough.schema.toDDL()}, token_ids array<int>"

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_size(batches):
            release_unused_memory()
            ids = encoder(batch["text"], batch["lookahead"])
            encoded = batch.select(columns).append_column("token_ids", ids)
            yield from pa.table(encoded).to_batches(max_chunksize=1 + len(batch) // 8)

    return segments.mapInArrow(encode_partition, schema)


def _find_overlap_boundaries(
    chunk: str, split: Splitter, pattern: str, size: int, overlap: int
) -> dict[str, list[int]]:
    """Return pre-token boundaries in a chunk's two overlaps, relative to each overlap's start."""

    def find_boundaries(start: int, scan_start: int) -> list[int]:
        sizes = map(len, split(chunk[scan_start : start + overlap]))
        boundaries = accumulate(sizes, initial=scan_start - start)
        return [
            offset for offset in boundaries if 0 <= offset <= overlap - _LOOKAHEAD_CHARS
        ]

    last_word = pattern == SPLIT_PATTERN and _LAST_WORD_START.search(chunk, 0, size)
    return {
        "head": find_boundaries(0, 0),
        "tail": find_boundaries(size, last_word.start() if last_word else 0),
    }


def _split_into_chunks(texts: DataFrame, size: int, overlap: int) -> DataFrame:
    """Split texts into overlapping chunks and shuffle them across the cluster.

    Returns (doc, chunk_no, chunk, copies), where `copies` is the number of identical input rows.
    """

    def add_overlaps(base_chunks: Column) -> Column:
        def extend_chunk(chunk: Column, index: Column) -> Column:
            return concat_ws("", chunk, left(get(base_chunks, index + 1), lit(overlap)))

        return transform(base_chunks, extend_chunk)

    base_chunks = regexp_extract_all("text", lit(f"(?s).{{1,{size}}}+"), 0)
    chunks = texts.select(
        "doc", posexplode(let(base_chunks, add_overlaps)).alias("chunk_no", "chunk")
    )
    return chunks.groupBy("doc", "chunk_no").agg(
        first("chunk").alias("chunk"), count("*").alias("copies")
    )


def _build_segments(
    chunks: DataFrame, split: Splitter, pattern: str, size: int, overlap: int
) -> DataFrame:
    """Reassemble chunks into segments that start and end on shared pre-token boundaries.

    Returns (doc, copies, segment_no, text, lookahead).
    """
    find_boundaries = partial(
        _find_overlap_boundaries,
        split=split,
        pattern=pattern,
        size=size,
        overlap=overlap,
    )
    boundaries = map_values(
        find_boundaries, "struct<head: array<int>, tail: array<int>>", "chunk"
    )
    doc_window = Window.partitionBy("doc").orderBy("chunk_no")
    shared = array_intersect(lag("boundaries.tail").over(doc_window), "boundaries.head")
    aligned_chunks = (
        chunks.withColumn("boundaries", boundaries)
        .withColumn("seam", array_min(shared))
        .withColumns(
            {
                "start": coalesce("seam", lit(0)),
                "stop": size + coalesce(lead("seam").over(doc_window), lit(0)),
                "segment_no": count("seam").over(doc_window),
            }
        )
    )
    start, stop = col("start"), col("stop")
    fragment = struct(
        "chunk_no",
        substring("chunk", start + 1, stop - start).alias("text"),
        substring("chunk", stop + 1, _LOOKAHEAD_CHARS).alias("lookahead"),
    )
    keys = "doc", "copies", "segment_no"
    fragments = aligned_chunks.select(*keys, fragment.alias("share")).repartition(*keys)
    segments = fragments.groupBy(*keys).agg(
        sort_array(collect_list("share")).alias("shares")
    )
    return segments.select(
        *keys,
        array_join("shares.text", "").alias("text"),
        element_at("shares.lookahead", -1).alias("lookahead"),
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return (doc_id, token_ids) for every row, including duplicates. Other columns are dropped.

    No special tokens are used, and a null or empty text produces an empty array. Chunk and
    overlap sizes do not affect the result.
    """
    if not _LOOKAHEAD_CHARS <= overlap_chars <= chunk_chars:
        raise ValueError(
            f"the overlap must be from {_LOOKAHEAD_CHARS} characters to a whole chunk"
        )
    split = make_splitter(vocabulary.pattern)
    encoder = _Encoder(vocabulary, split)
    texts = docs.select(document_key(), text_or_empty().alias("text"))
    is_single_chunk = length("text") <= chunk_chars
    short_texts = texts.filter(is_single_chunk).withColumn("lookahead", lit(""))
    encoded_short = _with_token_ids(short_texts, encoder)

    chunks = _split_into_chunks(
        texts.filter(~is_single_chunk), chunk_chars, overlap_chars
    )
    segments = _build_segments(
        chunks, split, vocabulary.pattern, chunk_chars, overlap_chars
    )
    sorted_segments = sort_array(collect_list(struct("segment_no", "token_ids")))
    encoded_long = (
        _with_token_ids(segments, encoder)
        .groupBy("doc", "copies")
        .agg(flatten(sorted_segments["token_ids"]).alias("token_ids"))
        .withColumn("copy", explode(sequence(lit(1), "copies")))
    )
    encoded = encoded_short.union(encoded_long.select("doc", "token_ids"))
    return encoded.select(col("doc.id").alias("doc_id"), "token_ids")


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. Returns null if the array is null or any id is null or unknown.

    The result is binary because a slice of a text's tokens may not be valid UTF-8.
    """
    ids = list(vocabulary.ranks.values())
    tokens = list(vocabulary.ranks)

    def concatenate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab_ids = pa.array(ids, pa.int32())
        vocab_tokens = pa.array(tokens, pa.binary())
        for batch in batches:
            token_bytes = vocab_tokens.take(pc.index_in(batch.values, vocab_ids))
            token_lists = pa.ListArray.from_arrays(
                batch.offsets, token_bytes, mask=batch.is_null()
            )
            yield pc.binary_join(token_lists, b"")

    return arrow_udf(concatenate, "binary")(token_ids)
