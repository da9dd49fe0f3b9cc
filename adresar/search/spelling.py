"""Detection and spelling correction of query words that do not occur in any address."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    length,
    map_from_entries,
    struct,
    try_element_at,
)

from adresar.functions.query_syntax import (
    apply_spelling_corrections,
    get_required_lexemes,
)
from adresar.functions.terms import lexemes
from adresar.operators.joins import BloomFilter, lookup
from adresar.sources.scratch import materialize

MIN_CORRECTED_LENGTH = 5


def vocabulary(rows: DataFrame, weight: Column | None = None) -> DataFrame:
    """Materialize each `lexeme` with its `row_count`, optionally weighting rows by `weight`."""
    exploded = rows.withColumn("lexeme", explode(lexemes("terms")))
    row_count = count("*") if weight is None else F.sum(weight)
    return materialize(exploded.groupBy("lexeme").agg(row_count.alias("row_count")))


def _wanted(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "request_id", explode(get_required_lexemes(col("query"))).alias("lexeme")
    )


def find_unknown_lexemes(parsed: DataFrame, vocab: DataFrame) -> DataFrame:
    """Count the requests for each out-of-vocabulary lexeme.

    `sole_count` is the number of requests in which it is the only unknown lexeme.
    """
    return (
        lookup(_wanted(parsed), vocab.select("lexeme"), "lexeme", "left_anti")
        .groupBy("request_id")
        .agg(collect_list("lexeme").alias("unknown"))
        .selectExpr(
            "request_id", "size(unknown) = 1 AS sole", "explode(unknown) AS lexeme"
        )
        .groupBy("lexeme")
        .agg(
            count("*").alias("request_count"),
            count_if("sole").alias("sole_count"),
            F.min("request_id").alias("first_request_id"),
        )
    )


def _edit_variants(num_chars: int, replacement_sql: str) -> Column:
    """Generate lexeme variants, replacing `num_chars` characters at each offset `i`."""
    variant_sql = f"concat(left(lexeme, i), {replacement_sql}, substring(lexeme, i + {num_chars + 1}))"
    return expr(
        f"transform(sequence(0, length(lexeme) - {num_chars}), i -> {variant_sql})"
    )


def find_corrections(parsed: DataFrame, vocab: DataFrame) -> DataFrame:
    """Find the most frequent lexeme at edit distance 1 for each sufficiently long unknown word.

    Avoids pairwise comparison by joining on patterns. Each known lexeme is keyed by itself and
    by every variant with one letter masked, and each unknown word by the patterns of its edits.
    The number of known lexemes per join key is therefore bounded by the alphabet size.
    """
    max_length = vocab.agg(F.max(length("lexeme"))).first()[0] or 0
    typos = (
        _wanted(parsed)
        .filter(
            (length("lexeme") >= MIN_CORRECTED_LENGTH) & ~col("lexeme").rlike("[0-9]")
        )
        .select("lexeme")
        .distinct()
        .join(vocab, "lexeme", "left_anti")
    )
    substitutions = _edit_variants(1, "'?'")
    insertions = _edit_variants(0, "'?'")
    deletions = _edit_variants(1, "''")
    transpositions = _edit_variants(2, "reverse(substring(lexeme, i + 1, 2))")
    typo_patterns = typos.filter(length("lexeme") <= max_length + 1).withColumn(
        "pattern", explode(concat(substitutions, insertions, deletions, transpositions))
    )
    vocab_patterns = vocab.select(
        explode(array_append(substitutions, col("lexeme"))).alias("pattern"),
        expr("struct(-row_count AS rarity, lexeme) AS candidate"),
    )
    best_candidates = (
        typo_patterns.join(vocab_patterns.hint("merge"), "pattern")
        .groupBy("lexeme")
        .agg(
            F.min("candidate").alias("best"),
            count_distinct("candidate").alias("candidates"),
        )
    )
    return typos.join(best_candidates, "lexeme", "left").selectExpr(
        "lexeme",
        "best.lexeme AS correction",
        "-best.rarity AS correction_rows",
        "int(coalesce(candidates, 0)) AS candidate_count",
    )


def apply_corrections(parsed: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply `corrections` to parsed requests, counting replaced lexemes in `corrected_count`."""
    replacements = corrections.select("lexeme", "correction").dropna()
    per_request = (
        lookup(
            BloomFilter(replacements.select("lexeme")).passing(_wanted(parsed)),
            replacements,
            "lexeme",
            "inner",
        )
        .groupBy("request_id")
        .agg(
            map_from_entries(collect_list(struct("lexeme", "correction"))).alias(
                "fixes"
            ),
            count("*").cast("int").alias("corrected_count"),
        )
    )
    query = apply_spelling_corrections(
        "query", lambda term: coalesce(try_element_at("fixes", term), term)
    )
    joined = parsed.join(per_request, "request_id", "left").fillna(
        {"corrected_count": 0}
    )
    return materialize(joined.withColumn("query", query).drop("fixes"))
