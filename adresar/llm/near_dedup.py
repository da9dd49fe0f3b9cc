"""Near-duplicate removal using SimHash fingerprints of word shingles and a binary trie self-join.

The join traverses pairs of trie nodes top-down and prunes a pair once the Hamming distance between
its prefixes exceeds the error budget. The budget grows with depth: if two fingerprints differ in
at most d bits and are split into d + 1 blocks on a ring, there is a starting block from which the
first j blocks contain fewer than j errors (Qin and Xiao, "Pigeonring", 2018). With one trie per
starting block, each trie can require an exact match near its root without missing any pair.

Spark expands the top levels of the tries until each node pair is small enough for a single task.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, greatest, least, lit

from adresar.llm.batches import map_groups, map_rows, find_run_starts
from adresar.llm.corpus import annotate_documents, document_key, text_or_empty
from adresar.llm.hamming import (
    FINGERPRINT_BITS,
    RowPairs,
    build_spanning_forest,
    split_oversized_groups,
    with_connected_components,
)
from adresar.llm.hashing import hash_each, simhash_from_hashes
from adresar.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
MAX_NODE_ROWS = 8192

_NODE_PAIR_KEYS = ["turn", "depth", "low", "high"]
_LEVELS_PER_PASS = 4
_PAIRS_PER_STEP = 1 << 16


def _compute_simhash(text: bytes, shingle_words: int) -> list[tuple[int]]:
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    return [(simhash_from_hashes(hash_each(map(b" ".join, shingles))),)]


def _compute_error_budgets(max_distance: int) -> list[int]:
    """Return the number of differing bits allowed for each prefix length from 0 to 64."""
    return [
        max(depth * (max_distance + 1) - 1, 0) // FINGERPRINT_BITS
        for depth in range(FINGERPRINT_BITS + 1)
    ]


def _assign_to_node_pair(df: DataFrame, other_node: Column) -> DataFrame:
    """Key each row by the unordered node pair (`node`, `other_node`)."""
    pair_keys = least("node", other_node).alias("low"), greatest(
        "node", other_node
    ).alias("high")
    return df.select("turn", "depth", *pair_keys, "node", "path", "fingerprint")


def _current_node_prefix() -> Column:
    return expr(f"shiftrightunsigned(path, {FINGERPRINT_BITS} - depth)")


def _build_exact_prefix_members(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Assign fingerprints to the deepest zero-budget nodes, which pair only with themselves."""
    n_tries = max_distance + 1
    rotations = lit([block * FINGERPRINT_BITS // n_tries for block in range(n_tries)])
    rotated = expr(
        "shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, 64 - turn)"
    )
    df = fingerprints.select("fingerprint", explode(rotations).alias("turn"))
    df = df.withColumns({"path": rotated, "depth": lit(FINGERPRINT_BITS // n_tries)})
    return _assign_to_node_pair(
        df.withColumn("node", _current_node_prefix()), col("node")
    )


def _descend_trie(members: DataFrame, budgets: list[int]) -> DataFrame:
    """Reassign members to each descendant node pair a few levels down that is within budget."""
    levels = f"least({_LEVELS_PER_PASS}, {FINGERPRINT_BITS} - depth)"
    descendants = members.selectExpr(
        "turn",
        "path",
        "fingerprint",
        f"depth + {levels} AS depth",
        f"shiftleft(if(node = low, high, low), {levels}) AS stem",
        f"explode(sequence(0L, shiftleft(1L, {levels}) - 1)) AS branch",
    ).withColumns({"node": _current_node_prefix(), "partner": expr("stem | branch")})
    within_budget = expr("bit_count(node ^ partner)") <= lit(budgets)[col("depth")]
    return _assign_to_node_pair(descendants.filter(within_budget), col("partner"))


def _branching_bit_masks(
    paths: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> np.ndarray:
    """Return a mask of all bits after the common prefix for each range of sorted paths."""
    mask = paths[start] ^ paths[stop - 1]
    for shift in (1, 2, 4, 8, 16, 32):
        mask |= mask >> shift
    return mask


def _find_split_points(
    paths: np.ndarray, start: np.ndarray, stop: np.ndarray, bit: np.ndarray
) -> np.ndarray:
    """Binary search each range for the start of its right child: the first path with `bit` set."""
    low, high = start, stop - 1
    while (high - low > 1).any():
        middle = (low + high) // 2
        is_set = paths[middle] & bit != 0
        low = np.where(is_set, low, middle)
        high = np.where(is_set, middle, high)
    return high


def _traverse_trie(
    paths: np.ndarray, roots: np.ndarray, budgets: np.ndarray
) -> RowPairs:
    """Yield the leaf pairs under the given node pairs that are within the error budget.

    A node is a range of the sorted paths, so non-branching levels are skipped. Each column of
    `roots` is a node pair: (start, stop, start, stop). Depth-first traversal bounds memory usage.
    """
    stack = [roots]
    while stack:
        pairs = stack.pop()
        if pairs.shape[1] > _PAIRS_PER_STEP:
            stack += np.array_split(pairs, 2, axis=1)
            continue
        mask_a = _branching_bit_masks(paths, *pairs[:2])
        mask_b = _branching_bit_masks(paths, *pairs[2:])
        pairs = np.where(mask_a >= mask_b, pairs, pairs[[2, 3, 0, 1]])
        suffix_mask = mask_a | mask_b
        prefix_distance = np.bitwise_count(
            (paths[pairs[0]] ^ paths[pairs[2]]) & ~suffix_mask
        )
        within_budget = (
            prefix_distance <= budgets[FINGERPRINT_BITS - np.bitwise_count(suffix_mask)]
        )
        is_leaf_pair = within_budget & (suffix_mask == 0)
        yield pairs[0, is_leaf_pair], pairs[2, is_leaf_pair]

        needs_split = within_budget & ~is_leaf_pair
        if needs_split.any():
            start, stop, other_start, other_stop = pairs[:, needs_split]
            split = _find_split_points(
                paths, start, stop, (suffix_mask[needs_split] >> 1) + 1
            )
            is_self_pair = start == other_start
            children = [
                np.stack(
                    [
                        start,
                        split,
                        np.where(is_self_pair, split, other_start),
                        other_stop,
                    ]
                ),
                np.stack(
                    [
                        split,
                        stop,
                        np.where(is_self_pair, split, other_start),
                        other_stop,
                    ]
                ),
                np.stack([start, split, start, split])[:, is_self_pair],
            ]
            stack.append(np.concatenate(children, axis=1))


def _link_members(
    *columns: np.ndarray, budgets: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Finish the traversal for a sorted batch of node pair members and return the edges."""
    rotation, depth, low, high, node, path, fingerprint = columns
    pair_bounds = np.append(find_run_starts(rotation, depth, low, high), len(node))
    node_bounds = np.append(
        find_run_starts(rotation, depth, low, high, node), len(node)
    )
    start, stop = pair_bounds[:-1], pair_bounds[1:]
    middle = node_bounds[np.searchsorted(node_bounds, start) + 1]
    is_self_pair = low[start] == high[start]
    roots = np.stack([start, middle, np.where(is_self_pair, start, middle), stop])
    leaf_pairs = _traverse_trie(
        path.view(np.uint64),
        roots[:, is_self_pair | (middle < stop)],
        np.array(budgets),
    )
    return build_spanning_forest(fingerprint, leaf_pairs)


def find_trie_links(
    fingerprints: DataFrame, max_distance: int, max_node_rows: int = MAX_NODE_ROWS
) -> DataFrame:
    """Return edges (a, b) between `fingerprint` values within `max_distance` bits of each other.

    The edges give the same connected components as the full set of matching pairs.
    `max_node_rows` limits a task's rows per node pair and does not affect the result.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS or max_node_rows < 2:
        raise ValueError("max_distance must be 0 to 63, and node_rows at least 2")
    budgets = _compute_error_budgets(max_distance)
    distinct_fingerprints = materialize(
        fingerprints.select("fingerprint").dropna().distinct()
    )
    initial_members = _build_exact_prefix_members(distinct_fingerprints, max_distance)
    members = split_oversized_groups(
        initial_members,
        _NODE_PAIR_KEYS,
        max_node_rows,
        partial(_descend_trie, budgets=budgets),
    )
    find_edges = partial(_link_members, budgets=budgets)
    return map_groups(members, _NODE_PAIR_KEYS, find_edges, "a bigint, b bigint")


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return (doc, fingerprint, first) per document, where `first` identifies its group."""
    texts = docs.select(document_key(), text_or_empty().cast("binary").alias("text"))
    simhash = partial(_compute_simhash, shingle_words=shingle_words)
    fingerprints = materialize(
        map_rows(texts, simhash, "fingerprint bigint", keep=["doc"]).distinct()
    )
    return with_connected_components(
        fingerprints, find_trie_links(fingerprints, max_distance)
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Add `fingerprint` and `component_id`, the smallest id in the document's connected component.

    Words are split on ASCII whitespace, and A-Z are lowercased. The XXH64 hash of every shingle,
    including duplicates, contributes to the SimHash, and tied bits are 0. A text with fewer than
    `shingle_words` words is a single shingle. Null or blank text has fingerprint 0, which is
    matched like any other. Two documents are connected if the Hamming distance between their
    fingerprints is at most `max_distance`.
    """
    return annotate_documents(
        docs,
        _assign_duplicate_groups(docs, shingle_words, max_distance),
        lambda group: {
            "fingerprint": group["fingerprint"],
            "component_id": group["first"]["id"],
        },
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the document with the smallest id in each `group_near_duplicates` group.

    Ties between different texts with the same id are broken by hash. All rows of a retained
    document are returned unchanged.
    """
    duplicates = (
        _assign_duplicate_groups(docs, shingle_words, max_distance)
        .filter("doc != first")
        .select("doc")
    )
    keys_to_drop = materialize(duplicates)
    return docs.join(keys_to_drop, document_key() == keys_to_drop["doc"], "left_anti")
