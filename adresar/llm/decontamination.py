"""Benchmark contamination detection using spaced seeds, implemented entirely in Spark SQL.

A seed hashes the tokens at the 1 positions of a fixed mask and ignores those at the 0 positions
(Ma, Tromp and Li, "PatternHunter", 2002). The masks guarantee that every window within the
substitution limit contains an unchanged seed. Corpus seeds are joined to benchmark seeds, and the
windows around each hit are verified token by token.

The corpus is scanned once and never shuffled. A Bloom filter of bounded size passes only likely
hits to the join, so the benchmark itself can be arbitrarily large.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from adresar.llm.corpus import document_key, text_or_empty
from adresar.sources.scratch import materialize

_TOKEN_PATTERN = r"[\p{L}\p{N}\p{M}]+"
_BLOOM_FILTER_WORDS = 1 << 21
# Keeps all windows around a hit within one 64-bit mask. Longer overlaps span several windows.
_MAX_WINDOW = 32


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed settings. An overlap is `window` aligned tokens with at most `substitutions` mismatches.

    Raises ValueError if the masks could miss such an overlap or the window exceeds 32 tokens.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111101", "1010100111")

    def __post_init__(self) -> None:
        if self.window > _MAX_WINDOW:
            raise ValueError(f"a window has at most {_MAX_WINDOW} tokens")
        placements = [
            {start + offset for offset, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"the masks miss a window with substitutions at {mismatches}"
                )

    @property
    def reach(self) -> int:
        """Maximum offset of a seed from the start of a window that contains it, in tokens."""
        return self.window - min(map(len, self.masks))


def _generate_seeds(
    texts: DataFrame, source_id: Column, seeds: SpacedSeeds
) -> DataFrame:
    """Return (owner, tokens, position, key) for each mask at each position of each text."""
    words = regexp_extract_all(lower(text_or_empty()), lit(_TOKEN_PATTERN), 0)
    hashed = texts.select(
        source_id.alias("owner"), transform(words, _hash_word).alias("tokens")
    )
    tokens = col("tokens")
    position = col("position")

    def hash_seed(mask_id: int, mask: str) -> Column:
        seed_tokens = [
            get(tokens, position + i) for i, bit in enumerate(mask) if bit == "1"
        ]
        return when(
            position + len(mask) <= size(tokens), xxhash64(lit(mask_id), *seed_tokens)
        )

    positions = sequence(lit(0), greatest(size(tokens) - 1, lit(0)))
    keys = array(
        *(hash_seed(mask_id, mask) for mask_id, mask in enumerate(seeds.masks))
    )
    exploded = hashed.withColumn("position", explode(positions))
    return exploded.withColumn("key", explode(keys)).filter(isnotnull("key"))


def _hash_word(word: Column) -> Column:
    return xxhash64(word)


def _seed_context_columns(seeds: SpacedSeeds, name: str) -> list[Column]:
    """Build columns for the tokens of all windows around a seed and their in-bounds range."""
    start = col("position") - seeds.reach
    length = seeds.reach + seeds.window
    return [
        array(*(get("tokens", start + offset) for offset in range(length))).alias(name),
        greatest(-start, lit(0)).alias(f"{name}_start"),
        least(size("tokens") - start, lit(length)).alias(f"{name}_stop"),
    ]


def _bloom_word_index() -> Column:
    return col("key").bitwiseAND(_BLOOM_FILTER_WORDS - 1)


def _bloom_bit_mask() -> Column:
    bits = [
        expr(f"shiftleft(1L, int(shiftright(key, {shift}) & 63))")
        for shift in (40, 46, 52, 58)
    ]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def _build_benchmark_seeds(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return (key, wording, width, item_id), deduplicating seeds with identical context."""
    width = least(size("tokens"), lit(seeds.window))
    return (
        _generate_seeds(benchmark, col("item_id"), seeds)
        .groupBy("key", *_seed_context_columns(seeds, "wording"), width.alias("width"))
        .agg(F.min("owner").alias("item_id"))
    )


def _verify_candidate_windows(hits: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return (doc, item_id, start, stop, changed) for each matching window around a seed hit."""
    offsets = range(seeds.reach + seeds.window)
    mismatch_bits = (
        f"if(get(context, {i}) = get(wording, {i}), 0L, {1 << i}L)" for i in offsets
    )
    in_bounds = """shift >= greatest(context_start, wording_start)
        AND shift + width <= least(context_stop, wording_stop)"""
    max_mismatches = f"if(width = {seeds.window}, {seeds.substitutions}, 0)"
    return (
        hits.withColumn("differing", expr(" | ".join(mismatch_bits)))
        .withColumn("shift", explode(lit(list(range(seeds.reach + 1)))))
        .withColumn(
            "changed", expr("bit_count((differing >> shift) & ((1L << width) - 1))")
        )
        .filter(f"{in_bounds} AND changed <= {max_mismatches}")
        .withColumn("start", col("position") - seeds.reach + col("shift"))
        .selectExpr("doc", "item_id", "start", "start + width AS stop", "changed")
    )


def _find_overlapping_windows(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return the distinct verified windows around all seeds shared by the corpus and benchmark."""
    benchmark_seeds = materialize(_build_benchmark_seeds(benchmark, seeds))
    bloom = benchmark_seeds.groupBy(_bloom_word_index().alias("word")).agg(
        bit_or(_bloom_bit_mask()).alias("bits")
    )
    might_contain = (_bloom_word_index() == col("word")) & (
        col("bits").bitwiseAND(_bloom_bit_mask()) == _bloom_bit_mask()
    )
    # Materialize to keep the corpus scan's generated code small enough for the JIT compiler.
    candidates = materialize(
        _generate_seeds(docs, document_key(), seeds)
        .join(broadcast(bloom), might_contain, "left_semi")
        .select(
            col("owner").alias("doc"),
            "position",
            "key",
            *_seed_context_columns(seeds, "context"),
        )
    )
    windows = _verify_candidate_windows(candidates.join(benchmark_seeds, "key"), seeds)
    return windows.groupBy("doc", "item_id", "start", "stop").agg(
        F.min("changed").alias("changed")
    )


def _merge_intervals(starts: Column, stops: Column) -> Column:
    """Merge intervals into disjoint spans, given their independently sorted starts and stops."""

    def has_gap_after(index: Column) -> Column:
        return coalesce(get(starts, index + 1) > get(stops, index), lit(True))

    return arrays_zip(
        F.filter(starts, lambda _, index: has_gap_after(index - 1)).alias("start"),
        F.filter(stops, lambda _, index: has_gap_after(index)).alias("stop"),
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per document that overlaps a benchmark item (item_id, text).

    Tokens are lowercased runs of letters and digits, indexed from 0. The output columns are
    `doc_id`, `item_ids`, `n_tokens` (number of overlapping tokens), `spans` (start and exclusive
    stop of each overlapping range) and `substitutions` (in the best-matching window). If several
    items have identical context around a hit, only the lowest id is reported.

    An item shorter than the window must match exactly and in full. Null items and items shorter
    than every mask never match. Other columns in both inputs are ignored.
    """
    overlaps = (
        _find_overlapping_windows(docs, benchmark, seeds)
        .groupBy("doc")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            sort_array(collect_list("start")).alias("starts"),
            sort_array(collect_list("stop")).alias("stops"),
            F.min("changed").alias("substitutions"),
        )
        .withColumn("spans", _merge_intervals(col("starts"), col("stops")))
    )
    n_tokens = aggregate(
        "spans", lit(0), lambda acc, span: acc + span["stop"] - span["start"]
    )
    return overlaps.withColumn("n_tokens", n_tokens).selectExpr(
        "doc.id AS doc_id", "item_ids", "n_tokens", "spans", "substitutions"
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the documents that `find_overlaps` would report and return the rest unchanged."""
    contaminated = materialize(
        _find_overlapping_windows(docs, benchmark, seeds).select("doc").distinct()
    )
    return docs.join(contaminated, document_key() == contaminated["doc"], "left_anti")
