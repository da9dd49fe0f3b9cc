"""Fallback matching that retries unmatched plain requests with one lexeme dropped."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    count_if,
    explode,
    size,
    struct,
)

from adresar.functions.query_syntax import build_clause
from adresar.functions.ranking import cover_rank
from adresar.operators.joins import BloomFilter, lookup
from adresar.search.clauses import (
    explode_clauses,
    find_candidate_groups,
    merged_hits,
    explode_plain_clauses,
)
from adresar.search.index import AddressIndex
from adresar.search.matching import join_entry_rows
from adresar.sources.scratch import materialize

MIN_PARTIAL_LEXEMES = 3


def _find_droppable_lexemes(unmatched: DataFrame, index: AddressIndex) -> DataFrame:
    """For each distinct query, list every `dropped_lexeme` that may leave only known lexemes."""
    queries = unmatched.select("failed_key", "lexemes").dropDuplicates(["failed_key"])
    exploded = queries.withColumn("lexeme", explode("lexemes"))
    (frequencies,) = index.pruned(exploded.select("lexeme"), index.frequencies)
    flagged = BloomFilter(frequencies.select("lexeme")).marked(exploded, "known")
    unknown_count = count_if(~col("known")).over(Window.partitionBy("failed_key"))
    droppable = flagged.withColumn("strays", unknown_count).filter(
        "strays = if(known, 0, 1)"
    )
    return droppable.withColumnRenamed("lexeme", "dropped_lexeme")


def find_partial_matches(parsed: DataFrame, index: AddressIndex) -> DataFrame:
    """For unmatched plain requests, find the best address that lacks only one `dropped_lexeme`."""
    clauses = explode_plain_clauses(parsed).filter(
        size("clause.lexemes") >= MIN_PARTIAL_LEXEMES
    )
    matched_keys = (
        merged_hits(index, find_candidate_groups(index, clauses))
        .select("clause_key")
        .distinct()
    )
    unmatched = materialize(
        lookup(clauses, matched_keys, "clause_key", "left_anti").selectExpr(
            "request_id", "clause_key AS failed_key", "clause.lexemes"
        )
    )

    # A query with more than `max_terms + 1` lexemes cannot match even with one dropped.
    max_terms = index.entries.agg(F.max(size("terms"))).first()[0] or 0
    relaxed_query = array(build_clause(array_remove("lexemes", col("dropped_lexeme"))))
    droppable = _find_droppable_lexemes(
        unmatched.filter(size("lexemes") <= max_terms + 1), index
    )
    relaxed_clauses = explode_clauses(
        droppable.select("failed_key", "dropped_lexeme", relaxed_query.alias("query"))
    )
    relaxed_clauses = materialize(relaxed_clauses.drop("query"))
    top_hits = (
        merged_hits(index, find_candidate_groups(index, relaxed_clauses))
        .groupBy("clause_key", cover_rank("terms", col("clause.lexemes")).alias("rank"))
        .agg(F.min("entry_id").alias("entry_id"))
    )
    best_matches = (
        lookup(relaxed_clauses, top_hits, "clause_key", "inner")
        .groupBy("failed_key")
        .agg(F.min(struct("rank", "entry_id", "dropped_lexeme")).alias("hit"))
    )
    return join_entry_rows(
        lookup(unmatched, best_matches, "failed_key").select("request_id", "hit.*"),
        index,
    )
