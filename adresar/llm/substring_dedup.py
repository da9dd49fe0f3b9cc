"""Exact substring deduplication of long passages using de Bruijn graph compaction.

Each k-word window is a graph edge that leads to the window starting one word later. A path of
repeated edges is non-branching if each edge always co-occurs with the next, so all its edges occur
in the same locations. Such a path is compacted to its first and last edge. Their source positions
identify each occurrence as a single span. Spans are then verified by the SHA-256 of their words,
so a collision in the 64-bit edge hashes never causes text to be removed.

Most text is unique and can be filtered out before building the graph. Equal windows have equal
minimizers (Roberts et al., "Reducing storage requirements for biological sequence comparison",
2004), so only segments with a repeated minimizer become edges. This filter has no false negatives.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_except,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    get,
    greatest,
    inline,
    lit,
    nullif,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from adresar.functions.values import hash_text, let
from adresar.llm.batches import map_rows, find_run_starts
from adresar.llm.corpus import annotate_documents, document_key, text_or_empty
from adresar.llm.hashing import make_block_slices, hash_each, compute_rolling_hashes
from adresar.operators.joins import lookup
from adresar.sources.scratch import materialize

WINDOW_WORDS = 35

_NO_EDGE = 0


def split_on_whitespace(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def _compute_minimizers(text: bytes, window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (minimizer, start, stop) arrays for the runs of windows that share a minimizer."""
    words = text.split()
    if len(words) >= window:
        shingle_size = (window + 2) // 3
        shingle_hashes = compute_rolling_hashes(hash_each(words), shingle_size).view(
            np.int64
        )
        windows = sliding_window_view(shingle_hashes, window - shingle_size + 1)
        min_indices = np.concatenate(
            [windows[block].argmin(axis=1) for block in make_block_slices(len(windows))]
        )
        min_indices += np.arange(len(min_indices))
        starts = find_run_starts(min_indices).astype(np.int32)
        yield shingle_hashes[min_indices[starts]], starts, np.append(
            starts[1:], np.int32(len(min_indices))
        )


def _find_candidate_segments(docs: DataFrame, window: int) -> DataFrame:
    """Return (doc, offset, text) for document segments that may contain a repeated window."""
    texts = docs.select(document_key(), text_or_empty().alias("text"))
    runs = map_rows(
        texts.withColumn("text", col("text").cast("binary")),
        partial(_compute_minimizers, window=window),
        "minimizer array<bigint>, start array<int>, stop array<int>",
        keep=["doc"],
    )
    runs = materialize(
        runs.select("doc", inline(arrays_zip("minimizer", "start", "stop")))
    )
    repeated_minimizers = materialize(
        runs.groupBy("minimizer").count().filter("count > 1").select("minimizer")
    )
    starts = collect_set("start")
    stops = collect_set("stop")
    merged_runs = arrays_zip(
        sort_array(array_except(starts, stops)).alias("start"),
        sort_array(array_except(stops, starts)).alias("stop"),
    )
    candidate_runs = (
        runs.join(repeated_minimizers, "minimizer", "left_semi")
        .groupBy("doc")
        .agg(merged_runs.alias("runs"))
    )

    def extract_segments(words: Column) -> Column:
        def build_segment(run: Column) -> Column:
            segment_words = F.slice(
                words, run["start"] + 1, run["stop"] - run["start"] + window - 1
            )
            return struct(
                run["start"].alias("offset"),
                array_join(segment_words, " ").alias("text"),
            )

        return transform("runs", build_segment)

    candidate_docs = texts.join(materialize(candidate_runs), "doc")
    return candidate_docs.select(
        "doc", inline(let(split_on_whitespace(col("text")), extract_segments))
    )


def _compute_edge_hashes(text: bytes, window: int) -> Iterator[tuple[np.ndarray]]:
    yield (compute_rolling_hashes(hash_each(text.split()), window).view(np.int64),)


def _explode_edges(segments: DataFrame, window: int) -> DataFrame:
    """Return (doc, offset, step, edge, previous) for every window in each segment."""
    edge_hashes = map_rows(
        segments.withColumn("text", col("text").cast("binary")),
        partial(_compute_edge_hashes, window=window),
        "edges array<bigint>",
        keep=["doc", "offset"],
    )
    previous_edge = coalesce(get("edges", col("step") - 1), lit(_NO_EDGE))
    exploded = edge_hashes.select("*", posexplode("edges").alias("step", "edge"))
    return exploded.select(
        "doc", "offset", "step", "edge", previous_edge.alias("previous")
    )


def _find_path_endpoints(occurrences: DataFrame) -> DataFrame:
    """Return (edge, opens) for the first and last edge of each repeated non-branching path.

    An edge extends a path if it has a single predecessor with the same occurrence count. After
    joining edges to their successors, the unmatched edges are exactly the path endpoints.
    """
    unique_predecessor = when(F.min("previous") == F.max("previous"), F.min("previous"))
    edges = occurrences.groupBy("edge").agg(
        count("*").alias("copies"),
        nullif(unique_predecessor, lit(_NO_EDGE)).alias("previous"),
    )
    repeated_edges = materialize(edges.filter("copies > 1"))
    successors = repeated_edges.filter("previous IS NOT NULL").selectExpr(
        "previous AS edge", "copies", "edge AS later"
    )
    edge_pairs = repeated_edges.selectExpr("edge", "copies", "edge AS earlier").join(
        successors, ["edge", "copies"], "full"
    )
    unmatched_edges = edge_pairs.filter("earlier IS NULL OR later IS NULL").selectExpr(
        "coalesce(earlier, later) AS edge", "earlier IS NULL AS opens"
    )
    return unmatched_edges.union(
        repeated_edges.filter("previous IS NULL").selectExpr("edge", "true")
    )


def _find_verified_spans(docs: DataFrame, window: int) -> DataFrame:
    """Return (doc, start, stop, passage, copies) for each occurrence of a repeated path."""
    if window < 1:
        raise ValueError("a window has at least one word")
    segments = materialize(_find_candidate_segments(docs, window))
    occurrences = _explode_edges(segments, window)

    def collect_steps(condition: Column) -> Column:
        return sort_array(collect_set(when(condition, col("step"))))

    paths = arrays_zip(
        collect_steps(col("opens")).alias("first"),
        collect_steps(~col("opens")).alias("last"),
    )
    endpoints = occurrences.join(materialize(_find_path_endpoints(occurrences)), "edge")
    segment_paths = endpoints.groupBy("doc", "offset").agg(paths.alias("paths"))

    def extract_spans(words: Column) -> Column:
        def build_span(path: Column) -> Column:
            span_words = F.slice(
                words, path["first"] + 1, path["last"] - path["first"] + window
            )
            return struct(
                (col("offset") + path["first"]).alias("start"),
                (col("offset") + path["last"] + window).alias("stop"),
                hash_text(array_join(span_words, " ")).alias("passage"),
            )

        return transform("paths", build_span)

    segments_with_paths = segments.join(segment_paths, ["doc", "offset"])
    spans = materialize(
        segments_with_paths.select(
            "doc", inline(let(split("text", " "), extract_spans))
        )
    )
    repeated_passages = (
        spans.groupBy("passage").agg(count("*").alias("copies")).filter("copies > 1")
    )
    return lookup(spans, repeated_passages, "passage", "inner")


def find_repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return (doc_id, start, stop, passage, copies) for every occurrence of a repeated passage.

    `start` and `stop` (exclusive) are zero-based word offsets; `passage` is the words' SHA-256.
    A passage ends where its set of occurrences changes, so adjacent spans can overlap.
    """
    spans = _find_verified_spans(docs, window)
    return spans.select(
        col("doc.id").alias("doc_id"), "start", "stop", "passage", "copies"
    )


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove all words in repeated windows from `text`, and add `n_words` and `n_removed`.

    Words are split on ASCII whitespace and compared without normalization. A window of `window`
    words is repeated if the same sequence starts anywhere else in the input, including in the same
    document. All occurrences are removed, along with each word's trailing whitespace; the remaining
    text keeps its formatting. Null texts and texts shorter than the window are left unchanged.
    Duplicate input rows count as repeats of each other.
    """
    sorted_spans = sort_array(collect_set(struct("start", "stop")))
    spans_by_doc = (
        _find_verified_spans(docs, window)
        .groupBy("doc")
        .agg(sorted_spans.alias("cuts"))
    )

    def build_output_columns(annotation: Column) -> dict[str, Column]:
        # Spans are never nested, so sorting by start also sorts by stop.
        starts = annotation["cuts"]["start"]
        stops = annotation["cuts"]["stop"]

        def remove_spans(tokens: Column) -> Column:
            retained_slices = zip_with(
                array_prepend(stops, 0),
                array_append(starts, size(tokens)),
                lambda start, stop: F.slice(
                    tokens, start + 1, greatest(stop - start, lit(0))
                ),
            )
            return array_join(flatten(retained_slices), "")

        def count_non_overlapping_words(span: Column, index: Column) -> Column:
            return span["stop"] - greatest(
                span["start"], get(annotation["cuts"], index - 1)["stop"]
            )

        text = col("text").cast("string")
        tokens = regexp_extract_all(text, lit(r"\s*\S+\s*"), 0)
        lengths = transform(annotation["cuts"], count_non_overlapping_words)
        n_removed = aggregate(lengths, lit(0), lambda acc, x: acc + x)
        return {
            "text": when(annotation.isNull(), text).otherwise(
                let(tokens, remove_spans)
            ),
            "n_words": size(split_on_whitespace(text_or_empty())).cast("bigint"),
            "n_removed": coalesce(n_removed, lit(0)).cast("bigint"),
        }

    return annotate_documents(docs, materialize(spans_by_doc), build_output_columns)
