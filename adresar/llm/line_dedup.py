"""Exact and fuzzy line-level deduplication across a corpus.

Near-duplicate lines are found with a deletion-neighbourhood join (Bocek, Hunt and Stiller, "Fast
similarity search in large dictionaries", 2007). A variant of a line has up to k characters deleted
and k gap markers, including one for each deletion. Two lines share a variant if and only if their
edit distance is at most k, so each line is compared only with the earliest line for each of its
variants, which avoids an all-pairs comparison.
"""

from collections.abc import Iterator
from functools import partial
from os.path import commonprefix

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    floor,
    inline,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from adresar.functions.values import let
from adresar.llm.batches import map_rows, map_values
from adresar.llm.corpus import annotate_documents, document_key, text_or_empty
from adresar.llm.hashing import HASH_BASE, compute_base_powers
from adresar.operators.joins import lookup
from adresar.sources.scratch import materialize

MAX_EDITS = 1
MIN_FUZZY_CHARS = 20

_TRIM_CHARS = " \t\r\f\v"
# Characters are hashed as their code point plus one, so the gap marker is above that range.
_GAP_SYMBOL = np.uint64(0x110001)


def _generate_variant_keys(
    symbols: np.ndarray, n_gaps: int, start: int = 0
) -> Iterator[np.ndarray]:
    """Yield polynomial hashes of all variants with gaps inserted or substituted from `start` on."""
    if n_gaps > 1:
        for pos in range(start, len(symbols) + 1):
            with_gap = np.insert(symbols, pos, _GAP_SYMBOL)
            yield from _generate_variant_keys(with_gap, n_gaps - 1, pos + 1)
            if pos < len(symbols):
                yield from _generate_variant_keys(
                    np.delete(with_gap, pos + 1), n_gaps - 1, pos + 1
                )
        return
    powers = compute_base_powers(len(symbols) + 1)
    prefix_hashes = np.cumulative_sum(symbols * powers[:-1], include_initial=True)
    prefix_with_gap = prefix_hashes + _GAP_SYMBOL * powers
    suffix_hashes = prefix_hashes[-1] - prefix_hashes
    yield (prefix_with_gap[:-1] + suffix_hashes[1:])[start:]
    yield (prefix_with_gap + suffix_hashes * HASH_BASE)[start:]


def _hash_line_variants(line: str, max_edits: int) -> Iterator[tuple[np.ndarray]]:
    symbols = np.frombuffer(line.encode("utf-32-le"), "<u4").astype(np.uint64) + 1
    return (
        (keys.view(np.int64),) for keys in _generate_variant_keys(symbols, max_edits)
    )


def within_edits(a: str, b: str, edits: int) -> bool:
    """Check whether the Levenshtein distance is at most `edits`, in time linear in the lengths."""
    prefix_len = len(commonprefix([a, b]))
    a, b = a[prefix_len:], b[prefix_len:]
    if not (a and b and edits):
        return len(a) + len(b) <= edits
    return any(
        within_edits(a[i:], b[j:], edits - 1) for i, j in ((1, 1), (1, 0), (0, 1))
    )


def _segment_blocking_keys(line: Column, line_len: Column, max_edits: int) -> Column:
    """Return blocking keys such that any two lines within `max_edits` edits share at least one.

    If the shorter line is split into `max_edits + 1` segments, at least one is unchanged and is
    preceded by no more edits than segments. If it is the last segment, no edits follow it
    (Li et al., "Pass-Join", 2011).
    """
    keys = []
    for len_diff in range(max_edits + 1):
        shorter_len = line_len - len_diff
        width = floor(shorter_len / (max_edits + 1)).cast("int")
        starts = [
            (n, width * n + shift)
            for n in range(max_edits)
            for shift in range(-n, n + 1)
        ]
        for segment, start in [*starts, (max_edits, line_len - width)]:
            keys.append(
                xxhash64(shorter_len, lit(segment), substring(line, start + 1, width))
            )
    return array_distinct(array(*keys))


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _trim_line(line: Column | str) -> Column:
    return btrim(line, lit(_TRIM_CHARS))


def _explode_lines(docs: DataFrame, max_edits: int, min_fuzzy_chars: int) -> DataFrame:
    """Return one (place, digest, segments) row per non-blank line."""
    lines = (
        docs.select(document_key(), text_or_empty().alias("text"))
        .select("doc", posexplode(_split_lines(col("text"))).alias("line_no", "line"))
        .select(
            struct("doc", "line_no").alias("place"), _trim_line("line").alias("line")
        )
        .withColumn("chars", length("line"))
    )
    line, line_len = col("line"), col("chars")
    blocking_keys = when(
        line_len >= min_fuzzy_chars, _segment_blocking_keys(line, line_len, max_edits)
    )
    return lines.filter(line != "").select(
        "place", unhex(md5(line)).alias("digest"), blocking_keys.alias("segments")
    )


def _filter_duplicate_keys(df: DataFrame) -> DataFrame:
    """Keep only the rows whose `key` occurs more than once."""
    duplicate_keys = df.groupBy("key").count().filter("count > 1").select("key")
    return df.join(materialize(duplicate_keys), "key", "left_semi")


def _collect_line_numbers(positions: DataFrame) -> DataFrame:
    return positions.groupBy("place.doc").agg(
        collect_set("place.line_no").alias("line_nos")
    )


def _fetch_lines(docs: DataFrame, positions: DataFrame) -> DataFrame:
    """Look up the trimmed line at each position and return (place, line) rows."""

    def select_lines(lines: Column) -> Column:
        return transform(
            "line_nos",
            lambda n: struct(n.alias("line_no"), _trim_line(lines[n]).alias("line")),
        )

    return (
        docs.select(document_key(), text_or_empty().alias("text"))
        .join(materialize(_collect_line_numbers(positions)), "doc")
        .select("doc", inline(let(_split_lines(col("text")), select_lines)))
        .select(struct("doc", "line_no").alias("place"), "line")
        .distinct()
    )


def _find_near_duplicate_lines(
    docs: DataFrame, distinct_lines: DataFrame, max_edits: int
) -> DataFrame:
    """Return the positions of distinct lines within `max_edits` edits of an earlier line.

    A line that shares no blocking key has no near duplicate, so it is filtered out before
    fetching text and generating variants.
    """
    candidate_positions = _filter_duplicate_keys(
        distinct_lines.select("place", explode("segments").alias("key"))
    )
    # A `line_id` hash collision only adds a false candidate, which the distance check rejects.
    lines = materialize(
        _fetch_lines(docs, candidate_positions).withColumn("line_id", xxhash64("place"))
    )
    repartitioned = lines.select("line_id", "line").repartition("line_id")
    hash_variants = partial(_hash_line_variants, max_edits=max_edits)
    variants = map_rows(
        repartitioned, hash_variants, "keys array<bigint>", keep=["line_id"]
    )
    shared_variants = _filter_duplicate_keys(
        variants.select("line_id", explode("keys").alias("key"))
    )
    variant_positions = materialize(
        shared_variants.join(lines.select("line_id", "place"), "line_id")
    )
    earliest = variant_positions.groupBy("key").agg(F.min("place").alias("earlier"))
    candidate_pairs = lookup(variant_positions, earliest, "key", "inner").filter(
        "place != earlier"
    )
    originals = lines.select(
        col("place").alias("earlier"), col("line").alias("original")
    )
    is_near_duplicate = map_values(
        partial(within_edits, edits=max_edits), "boolean", "line", "original"
    )
    pairs = candidate_pairs.select("place", "earlier").distinct().join(lines, "place")
    return pairs.join(originals, "earlier").filter(is_near_duplicate).select("place")


def _find_duplicate_lines(
    docs: DataFrame, max_edits: int, min_fuzzy_chars: int
) -> DataFrame:
    """Return (doc, line_nos) for each document that has duplicate lines to remove."""
    occurrences = materialize(_explode_lines(docs, max_edits, min_fuzzy_chars))
    agg_exprs = F.min("place").alias("place"), first("segments").alias("segments")
    distinct_lines = materialize(
        occurrences.groupBy("digest").agg(*agg_exprs, count("*").alias("n"))
    )
    duplicate_digests = distinct_lines.filter("n > 1").select(
        "digest", col("place").alias("earlier")
    )
    duplicates = (
        occurrences.join(duplicate_digests, "digest")
        .filter("place != earlier")
        .select("place")
    )
    if max_edits:
        duplicates = duplicates.union(
            _find_near_duplicate_lines(docs, distinct_lines, max_edits)
        )
    return materialize(_collect_line_numbers(duplicates))


def _remove_lines(duplicates: Column) -> Column:
    def rebuild_text(lines: Column) -> Column:
        retained_line_nos = array_except(
            sequence(lit(0), size(lines) - 1), duplicates["line_nos"]
        )
        return array_join(transform(retained_line_nos, lambda n: lines[n]), "\n")

    text = col("text").cast("string")
    return when(duplicates.isNull(), text).otherwise(
        let(_split_lines(text), rebuild_text)
    )


def drop_duplicate_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_fuzzy_chars: int = MIN_FUZZY_CHARS
) -> DataFrame:
    """Remove lines from `text` that duplicate an earlier line. Other columns are unchanged.

    Lines are split on line feeds, numbered from 0, and ordered by document id, then line number.
    Comparison ignores leading and trailing whitespace. A line is removed if an earlier input line
    in any document is identical, or is within `max_edits` character edits and both lines have at
    least `min_fuzzy_chars` characters. A candidate line of n characters generates about
    (2n) ** `max_edits` variants, so values above 1 are only practical for short lines.

    Blank lines and null texts are preserved, and a document keeps its row even if all its lines
    are removed. Different texts with the same id are ordered by hash.
    """
    duplicate_lines = _find_duplicate_lines(docs, max_edits, min_fuzzy_chars)
    return annotate_documents(
        docs, duplicate_lines, lambda duplicates: {"text": _remove_lines(duplicates)}
    )


def dedup_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_fuzzy_chars: int = MIN_FUZZY_CHARS
) -> DataFrame:
    """Like `drop_duplicate_lines`, but add the original `n_lines` and `removed_lines` indices."""

    def build_columns(duplicates: Column) -> dict[str, Column]:
        return {
            "text": _remove_lines(duplicates),
            "n_lines": when(
                text_or_empty() != "", size(_split_lines(text_or_empty()))
            ).otherwise(0),
            "removed_lines": coalesce(sort_array(duplicates["line_nos"]), array()),
        }

    return annotate_documents(
        docs, _find_duplicate_lines(docs, max_edits, min_fuzzy_chars), build_columns
    )
