"""Batch matching of requests to their best addresses.

Requests must be *parsed*: one materialized row per `request_id`, with its `query`. Hits are
ordered by rank, nulls last, and then by `entry_id`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    dense_rank,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    min_by,
    row_number,
    struct,
    unix_seconds,
    when,
)

from adresar.functions.query_syntax import (
    parse_alternatives,
    is_plain_query,
    build_query,
)
from adresar.functions.ranking import cover_rank
from adresar.functions.terms import Analyzer
from adresar.operators.joins import BloomFilter, lookup
from adresar.search.clauses import explode_clauses
from adresar.search.first_hits import EVERYWHERE, first_hits
from adresar.search.index import ROW_COLUMNS, AddressIndex
from adresar.sources.location import Location
from adresar.sources.scratch import materialize
from adresar.sources.table import Table

_ANSWERS_SCHEMA = """
    request_id bigint, matched boolean, id_ bigint, objectid bigint, regioncode string,
    fulladdress string, geocoder_text string, record_json string, rank double
"""
_TYPICAL_ENTRIES_PER_ENTITY = 2


def parse_requests(requests: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Parse each `request_text` into a `query` and materialize the result.

    `clause_nos` holds the original position of each clause, and `plain` indicates whether the
    text is just a sequence of words.
    """
    parsed = requests.withColumn(
        "parts", parse_alternatives("request_text", analyzer)
    ).withColumns(
        {
            "query": build_query("parts"),
            "clause_nos": col("parts.clause_no"),
            "plain": is_plain_query("parts"),
        }
    )
    return materialize(parsed.drop("parts"))


def hit_order() -> Column:
    """Return a struct sort key that puts the best hit first and unmatched rows last."""
    unscored = isnull("rank").alias("unscored")
    return struct(isnull("entry_id").alias("missed"), unscored, "rank", "entry_id")


def join_entry_rows(hits: DataFrame, index: AddressIndex) -> DataFrame:
    """Join each `entry_id` to its search row and add a `matched` flag."""
    hits = materialize(hits)
    entry_ids = hits.select("entry_id")
    (entries,) = index.pruned(entry_ids, index.entries)
    rows = BloomFilter(entry_ids).passing(entries.select("entry_id", *ROW_COLUMNS))
    return lookup(hits, rows, "entry_id").withColumn("matched", isnotnull("entry_id"))


def clause_rank() -> Column:
    """Compute an entry's rank for its matching `clause`."""
    return cover_rank("terms", col("clause.lexemes"))


def find_best_matches(
    parsed: DataFrame, index: AddressIndex, region: Column | None = None
) -> DataFrame:
    """Return one row per request with `matched` and the `rank` and search row of its top hit.

    If `region` is not null for a request, only addresses in that region are considered.
    """
    queries = parsed.select("request_id", "query")
    keys = ["clause_key"]
    if region is not None:
        scope = coalesce(region, lit(EVERYWHERE)).alias("scope")
        queries = parsed.select("request_id", "query", scope)
        keys = ["clause_key", "scope"]
    clauses = explode_clauses(queries)
    top_hits = (
        first_hits(index, clauses, clause_rank(), merged=True)
        .groupBy(*keys, "rank")
        .agg(F.min("entry_id").alias("entry_id"))
    )
    best_matches = (
        lookup(clauses, top_hits, keys)
        .groupBy("request_id")
        .agg(F.min(hit_order()).alias("hit"))
    )
    return join_entry_rows(
        best_matches.select("request_id", "hit.entry_id", "hit.rank"), index
    )


def match_requests(requests: DataFrame, index: AddressIndex) -> DataFrame:
    """Run `find_best_matches` on (request_id, request_text) rows, using the index's analyzer."""
    texts = requests.select("request_id", "request_text")
    answers = find_best_matches(parse_requests(texts, index.analyzer), index)
    return answers.select("request_id", "matched", *ROW_COLUMNS, "rank")


def answers_table(location: Location) -> Table:
    """Return the table that stores `find_best_matches` results."""
    return Table(location, _ANSWERS_SCHEMA)


def _top_entities(hits: DataFrame, key: str, length: int) -> DataFrame:
    """Return the best hit and `place` of each of the top `length` entities per key."""
    return (
        hits.groupBy(key, "objectid")
        .agg(F.min(hit_order()).alias("hit"))
        # Spark applies this limit in each task before the shuffle, so hot keys stay small.
        .withColumn("place", row_number().over(Window.partitionBy(key).orderBy("hit")))
        .filter(col("place") <= length)
        .select(key, "objectid", "place", "hit.rank", "hit.entry_id")
    )


def _prune_candidates(hits: DataFrame, index: AddressIndex, length: int) -> DataFrame:
    """Prune each clause's hits, retaining the best hit of each of its top `length` entities.

    Entities with at most `_TYPICAL_ENTRIES_PER_ENTITY` entries occupy a bounded number of ranks
    ahead of the last entity needed. Each entity that may have more entries is ranked separately.
    """
    frequent_entities = (
        index.entries.groupBy("objectid")
        .count()
        .filter(col("count") > _TYPICAL_ENTRIES_PER_ENTITY)
    )
    flagged = BloomFilter(frequent_entities.select("objectid")).marked(hits, "apart")
    window = Window.partitionBy(
        "clause_key", "apart", when(col("apart"), col("objectid"))
    )
    # Duplicate hits share a dense rank. Spark also applies the limit before the shuffle.
    ranked = flagged.withColumn(
        "place", dense_rank().over(window.orderBy("rank", "entry_id"))
    )
    return ranked.filter(col("place") <= (length - 1) * _TYPICAL_ENTRIES_PER_ENTITY + 1)


def find_top_candidates(
    parsed: DataFrame, index: AddressIndex, length: int
) -> DataFrame:
    """Return up to `length` distinct entities per request, ranked by `place`.

    The index must be built with `shortlist_index`.
    """
    clauses = explode_clauses(parsed.select("request_id", "query"))
    hits = first_hits(index, clauses, clause_rank(), things=length)
    per_clause = _top_entities(
        _prune_candidates(hits, index, length), "clause_key", length
    )
    candidates = lookup(clauses, per_clause, "clause_key", "inner")
    per_request = _top_entities(candidates, "request_id", length)
    return join_entry_rows(per_request.drop("objectid"), index)


def count_requests_by_entity(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """Count the requests and distinct spellings for each entity among the ranked answers."""
    ranked_answers = answers.filter("rank IS NOT NULL").select(
        "request_id", "objectid", "fulladdress"
    )
    return (
        requests.join(ranked_answers, "request_id")
        .groupBy("objectid")
        .agg(
            min_by("fulladdress", "request_id").alias("fulladdress"),
            count("*").alias("request_count"),
            count_distinct("request_text").alias("spelling_count"),
            F.min("request_id").alias("first_request_id"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )


def compute_daily_accuracy(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """Count confirmed requests per UTC day received: total, correct, incorrect and unmatched."""
    day = date_from_unix_date(floor(unix_seconds("received_at") / 86_400).cast("int"))
    confirmed = requests.filter("chosen_objectid IS NOT NULL")
    return (
        confirmed.join(
            BloomFilter(confirmed.select("request_id")).passing(answers), "request_id"
        )
        .groupBy(day.alias("day"))
        .agg(
            count("*").alias("confirmed_count"),
            expr("count_if(objectid = chosen_objectid) AS right_count"),
            expr("count_if(objectid != chosen_objectid) AS wrong_count"),
            expr("count_if(NOT matched) AS unmatched_count"),
        )
    )
