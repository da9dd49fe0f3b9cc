"""SimHash document fingerprints and near-duplicate search within a Hamming radius.

Fingerprints follow Charikar, "Similarity estimation techniques from rounding algorithms" (2002).
The search uses the permuted block tables of Manku, Jain and Das Sarma, "Detecting near-duplicates
for web crawling" (2007). When split into `radius + 3` blocks, two close fingerprints match on at
least three, so they share a bucket in the table keyed by those three blocks.
"""

import re
from functools import partial
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    col,
    explode,
    expr,
    lit,
    struct,
    xxhash64,
)

from adresar.llm.batches import map_groups, map_values
from adresar.llm.corpus import generate_temp_column_names
from adresar.llm.hamming import (
    FINGERPRINT_BITS,
    RowPairs,
    build_spanning_forest,
    split_oversized_groups,
    with_connected_components,
)
from adresar.llm.hashing import hash_each, simhash_from_hashes, compute_rolling_hashes
from adresar.sources.scratch import materialize

MAX_HAMMING_DISTANCE = 3
MAX_BUCKET_ROWS = 2048

_KEY_BLOCKS = 3
_WORD_PATTERN = re.compile(r"\w+")
# Integer weights sum exactly, which keeps fingerprints deterministic across machines.
_WEIGHT_SCALE = 1024


def _weighted_simhash(text: str | None, term_words: int) -> int:
    lower_text = (text or "").lower()
    words = _WORD_PATTERN.findall(lower_text) or lower_text.split()
    if not words:
        return 0
    hashes = compute_rolling_hashes(
        hash_each(map(str.encode, words)), min(term_words, len(words))
    )
    shingles, counts = np.unique(hashes, return_counts=True)
    return simhash_from_hashes(shingles, np.rint(_WEIGHT_SCALE * (1 + np.log(counts))))


def compute_fingerprint(text: Column | str, term_words: int = 2) -> Column:
    """Compute the 64-bit SimHash of the full text, or 0 if it is null or blank.

    Features are shingles of `term_words` lowercased words, or all words of a shorter text. Text
    without letters or digits is split on whitespace. Each shingle's hash contributes to every bit
    with weight 1 + ln(count), and ties resolve to 0. No corpus statistics are used, so fingerprints
    from different runs are comparable.
    """
    return map_values(partial(_weighted_simhash, term_words=term_words), "bigint", text)


def _replicate_by_mask(rows: DataFrame, masks: Column) -> DataFrame:
    """Replicate each row into one table per mask. Masking replaces the paper's permutations."""
    replicated = rows.select("bucket", "fingerprint", explode(masks).alias("mask"))
    bucket = xxhash64("bucket", "mask", col("fingerprint").bitwiseAND(col("mask")))
    return replicated.select(bucket.alias("bucket"), "fingerprint")


def _build_block_tables(df: DataFrame, radius: int, max_bucket_rows: int) -> DataFrame:
    """Return (bucket, fingerprint) rows where any two close fingerprints share a bounded bucket.

    Oversized buckets are split into sub-tables keyed on `radius + 1` blocks of their varying bits.
    """
    if not 0 <= radius < max_bucket_rows.bit_length():
        raise ValueError(
            "radius must not be negative, and a bucket must hold 2**radius rows"
        )
    n_blocks = radius + _KEY_BLOCKS
    blocks = [
        sum(1 << bit for bit in range(start, FINGERPRINT_BITS, n_blocks))
        for start in range(n_blocks)
    ]
    masks = np.array(list(map(sum, combinations(blocks, _KEY_BLOCKS))), np.uint64).view(
        np.int64
    )
    sub_bucket_masks = expr(f"""transform(sequence(0, {radius}), block -> aggregate(
            filter(filter(sequence(0, {FINGERPRINT_BITS - 1}), bit -> getbit(varying, bit) = 1),
                   (bit, place) -> place % {radius + 1} = block),
            0L, (mask, bit) -> mask | shiftleft(1L, bit)))""")
    distinct = materialize(df.select("fingerprint").dropna().distinct())
    return split_oversized_groups(
        _replicate_by_mask(distinct.withColumn("bucket", lit(0)), lit(masks.tolist())),
        ["bucket"],
        max_bucket_rows,
        partial(_replicate_by_mask, masks=sub_bucket_masks),
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying"),
    )


def _probe_buckets(
    buckets: np.ndarray, fingerprints: np.ndarray, radius: int
) -> RowPairs:
    """Yield same-bucket row pairs within `radius`, using one vectorised pass per row offset."""
    bits = fingerprints.view(np.uint64)
    rows = np.arange(len(buckets))
    offset = 0
    while len(rows):
        offset += 1
        rows = rows[rows + offset < len(buckets)]
        rows = rows[buckets[rows] == buckets[rows + offset]]
        matches = rows[np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= radius]
        yield matches, matches + offset


def find_close_pairs(
    df: DataFrame,
    radius: int = MAX_HAMMING_DISTANCE,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return (a, b, distance) for all `fingerprint` pairs a < b within Hamming distance `radius`.

    Fingerprints are deduplicated and nulls dropped. `max_bucket_rows` does not affect the result.
    """

    def find_pairs(buckets: np.ndarray, fingerprints: np.ndarray) -> list[np.ndarray]:
        sides = zip(*_probe_buckets(buckets, fingerprints, radius))
        return [fingerprints[np.concatenate(rows)] for rows in sides]

    tables = _build_block_tables(df, radius, max_bucket_rows)
    pairs = map_groups(tables, ["bucket"], find_pairs, "a bigint, b bigint").distinct()
    return pairs.withColumn("distance", expr("bit_count(a ^ b)"))


def with_class_ids(
    df: DataFrame,
    radius: int = MAX_HAMMING_DISTANCE,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Add `class_id`, the minimum id in each connected component, to (doc_id, fingerprint) rows.

    Components are those formed by `find_close_pairs`, but the pairs are never materialized, so the
    row count stays linear in the size of a near-duplicate group. A null fingerprint gets a null
    `class_id`. `df` is read more than once, so materialize it first.
    """

    def find_edges(
        buckets: np.ndarray, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return build_spanning_forest(
            fingerprints, _probe_buckets(buckets, fingerprints, radius)
        )

    tables = _build_block_tables(df, radius, max_bucket_rows)
    edges = map_groups(tables, ["bucket"], find_edges, "a bigint, b bigint")
    min_docs = df.groupBy("fingerprint").agg(F.min(struct("doc_id")).alias("doc"))
    (temp_col,) = generate_temp_column_names(df, "class")
    classes = with_connected_components(min_docs, edges).select(
        struct("fingerprint", "first").alias(temp_col)
    )
    joined = df.join(
        classes, col("fingerprint") == col(f"{temp_col}.fingerprint"), "left"
    )
    return joined.withColumn("class_id", col(f"{temp_col}.first.doc_id")).drop(temp_col)
