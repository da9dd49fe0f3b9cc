"""Shared helpers for 64-bit fingerprint search: group size limits and connected components."""

from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, coalesce, col, count, lower, lpad

from adresar.operators.graph import connected_components
from adresar.operators.joins import lookup, union_by_name
from adresar.sources.scratch import materialize

FINGERPRINT_BITS = 64

RowPairs = Iterable[tuple[np.ndarray, np.ndarray]]


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return lower(lpad(F.hex(fingerprint), FINGERPRINT_BITS // 4, "0"))


def hamming_similarity(a: Column, b: Column) -> Column:
    """Return the fraction of matching bits: 1 for duplicates, about 0.5 for unrelated inputs."""
    return 1 - bit_count(a.bitwiseXOR(b)) / FINGERPRINT_BITS


def split_oversized_groups(
    df: DataFrame,
    keys: list[str],
    limit: int,
    split: Callable[[DataFrame], DataFrame],
    *agg_exprs: Column,
) -> DataFrame:
    """Repeatedly apply `split` to groups with more than `limit` rows until none remain.

    `split` receives the rows joined with their group's `agg_exprs` and must return smaller groups.
    """
    bounded_dfs = []
    while True:
        group_stats = df.groupBy(*keys).agg(count("*").alias("members"), *agg_exprs)
        oversized = materialize(group_stats.filter(col("members") > limit))
        if oversized.isEmpty():
            return union_by_name([*bounded_dfs, df])
        bounded_dfs.append(df.join(oversized, keys, "left_anti"))
        df = materialize(split(df.join(oversized, keys)))


def build_spanning_forest(
    fingerprints: np.ndarray, pairs: RowPairs
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce `pairs` to at most one fingerprint edge per row, preserving connected components."""
    rows = np.arange(len(fingerprints))
    parent = rows.copy()
    for a, b in pairs:
        while (disconnected := parent[a] != parent[b]).any():
            a = parent[a[disconnected]]
            b = parent[b[disconnected]]
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
    has_parent = parent != rows
    return fingerprints[has_parent], fingerprints[parent[has_parent]]


def with_connected_components(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `first` to (doc, fingerprint) rows: the minimum `doc` reachable via `edges` (a, b)."""
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    labelled = lookup(df, materialize(components), "fingerprint").withColumn(
        "component", coalesce("component", "fingerprint")
    )
    min_docs = labelled.groupBy("component").agg(F.min("doc").alias("first"))
    return lookup(labelled, min_docs, "component").drop("component")
