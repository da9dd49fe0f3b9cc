"""Aggregate each request's hits by cover-density distance without enumerating every hit.

A hit's distance depends on all the clauses it matches. Most hits match only the query's broadest
clause, so they are counted and searched as a single `bulk` clause. Only hits that match the
positive part of a narrower clause are scored per query.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    exists,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)

from adresar.functions.query_syntax import build_clause, matches_clause
from adresar.functions.ranking import cover_density_distance
from adresar.functions.values import let
from adresar.operators.joins import lookup, union_by_name
from adresar.search.clauses import clause_hits, demand, is_open, hash_key
from adresar.search.counting import HitCounter, compute_signed_counts
from adresar.search.first_hits import first_hits
from adresar.search.index import AddressIndex
from adresar.search.matching import join_entry_rows
from adresar.session import run_concurrently
from adresar.sources.scratch import materialize


def _density_distance(clause_lexemes: Column) -> Column:
    return let(clause_lexemes, lambda lexemes: cover_density_distance("terms", lexemes))


def _split_clauses(queries: DataFrame, index: AddressIndex) -> DataFrame:
    """Return each query's `closed` clauses, `narrower` positive parts and `bulk` clause."""
    closed_clauses = F.filter("query", lambda clause: ~is_open(clause))
    closed_by_query = queries.select("query_key", closed_clauses.alias("closed"))
    broadest_slots = (
        closed_by_query.select(
            "query_key", posexplode("closed.lexemes").alias("slot", "lexemes")
        )
        .withColumn("lexeme", explode("lexemes"))
        .transform(lookup, index.frequencies, "lexeme")
        .groupBy("query_key", "slot")
        .agg(F.min(coalesce("entries", lit(0))).alias("at_most"))
        .groupBy("query_key")
        .agg(F.max(struct("at_most", "slot"))["slot"].alias("slot"))
    )
    broadest = col("closed")[col("slot")]
    other_clauses = F.filter("closed", lambda _, slot: slot != col("slot"))
    narrower = array_distinct(
        transform(other_clauses, lambda clause: clause.dropFields("excluded"))
    )
    bulk_clause = build_clause(
        broadest.lexemes,
        broadest.phrases,
        sort_array(concat(broadest.excluded, narrower)),
    )
    return closed_by_query.join(broadest_slots, "query_key").withColumns(
        {"narrower": narrower, "bulk": bulk_clause, "bulk_key": hash_key(bulk_clause)}
    )


def _score_broad_hits(split: DataFrame, index: AddressIndex) -> DataFrame:
    """Return (query_key, distance, hit_count, entry_id) for hits of only the broadest clause."""
    bulk_queries = split.selectExpr(
        "bulk_key AS query_key", "array(bulk) AS query", "bulk.lexemes AS own"
    )
    clauses = split.selectExpr("bulk_key AS clause_key", "bulk AS clause")
    counts, hits = run_concurrently(
        split.sparkSession,
        lambda: compute_signed_counts(
            bulk_queries, index, carry=["own"], kind=_density_distance(array("own"))
        ),
        lambda: first_hits(
            index, clauses, kind=_density_distance(array("clause.lexemes"))
        ),
    )
    distance_counts = (
        union_by_name([counts.withColumnRenamed("query_key", "clause_key"), hits])
        .groupBy(col("clause_key").alias("bulk_key"), col("kind").alias("distance"))
        .agg(F.sum("row_count").alias("hit_count"), F.min("entry_id").alias("entry_id"))
    )
    return lookup(
        split.select("query_key", "bulk_key"), distance_counts, "bulk_key", "inner"
    )


def _score_narrow_hits(split: DataFrame, index: AddressIndex) -> DataFrame:
    """Return (query_key, entry_id, hit_count, distance) per hit of a `narrower` positive part."""
    narrow_clause = explode(transform("narrower", demand)).alias("clause")
    clauses = split.select("query_key", "closed", narrow_clause).withColumn(
        "clause_key", hash_key("clause")
    )
    matching_clauses = F.filter(
        "closed", lambda clause: matches_clause("terms", clause)
    )
    return (
        clause_hits(index, clauses)
        .join(clauses.drop("clause"), "clause_key")
        .select(
            "query_key",
            "entry_id",
            "row_count",
            _density_distance(matching_clauses.lexemes).alias("distance"),
        )
        .distinct()
        .withColumnRenamed("row_count", "hit_count")
    )


def count_hits_by_distance(
    parsed_requests: DataFrame, index: AddressIndex
) -> DataFrame:
    """Return `hit_count`, the first hit and its one-based rank (`place`) per request and `distance`.

    Hits matched only by an open clause are counted at infinite distance, with no first hit reported.
    """
    keyed_requests = parsed_requests.select(
        "request_id", "query", hash_key("query").alias("query_key")
    )
    queries = keyed_requests.select("query_key", "query").distinct()
    split = materialize(_split_clauses(queries, index))
    broad_hits, narrow_hits, open_query_totals = run_concurrently(
        parsed_requests.sparkSession,
        lambda: _score_broad_hits(split, index),
        lambda: _score_narrow_hits(split, index),
        lambda: HitCounter(queries.filter(exists("query", is_open)), index).per_query(),
    )
    distance_counts = materialize(
        union_by_name([broad_hits, narrow_hits])
        .groupBy("query_key", "distance")
        .agg(F.sum("hit_count").alias("hit_count"), F.min("entry_id").alias("entry_id"))
    )
    scored_counts = distance_counts.filter("distance IS NOT NULL")
    unscored_counts = (
        union_by_name(
            [
                open_query_totals,
                scored_counts.selectExpr("query_key", "-hit_count AS hit_count"),
            ]
        )
        .groupBy("query_key", lit(math.inf).cast("float").alias("distance"))
        .agg(F.sum("hit_count").alias("hit_count"))
    )
    running_total = F.sum("hit_count").over(
        Window.partitionBy("query_key").orderBy("distance")
    )
    rank = running_total - col("hit_count") + 1
    ranked_counts = (
        union_by_name([scored_counts, unscored_counts])
        .filter("hit_count > 0")
        .withColumn("place", rank)
    )
    results = lookup(
        keyed_requests.drop("query"), ranked_counts, "query_key", "inner"
    ).drop("query_key")
    return join_entry_rows(results, index)
