"""Single-query search over a stored search table."""

import json
import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    from_json,
    lit,
    row_number,
    size,
    to_json,
    transform,
)

from adresar.functions.query_syntax import matches_clause, parse_query
from adresar.functions.ranking import (
    cover_density_distance,
    cover_rank,
    get_tiebreak_keys,
)
from adresar.functions.terms import (
    Analyzer,
    contains_all_lexemes,
    lexemes,
    find_positions,
)
from adresar.functions.values import let, normalize_region_code
from adresar.operators.joins import KeySet, listed
from adresar.operators.ordering import with_global_row_number


def postings(rows: DataFrame) -> DataFrame:
    """Build an inverted index with one row per search row and lexeme, including its positions."""
    return rows.withColumn("lexeme", explode(lexemes("terms"))).select(
        "lexeme",
        "id_",
        "objectid",
        "regioncode",
        find_positions("terms", array("lexeme")).alias("positions"),
    )


def _rank_top_hits(hits: DataFrame, score_col: str, limit: int | None) -> DataFrame:
    order = [asc_nulls_last(score_col), *get_tiebreak_keys()]
    if limit is None:
        return with_global_row_number(hits, order, "place").orderBy("place")
    top_hits = hits.orderBy(*order).limit(limit)
    return top_hits.withColumn(
        "place", row_number().over(Window.orderBy(*order)).cast("bigint")
    )


class TextSearch:
    """A single text query, parsed once with the analyzer of the table being searched.

    If `regions` is given, the search is restricted to the valid region codes in it.
    """

    def __init__(
        self,
        spark: SparkSession,
        text: str,
        analyzer: Analyzer,
        regions: Iterable[str | int] | None = None,
    ):
        codes = lit([str(code) for code in regions or ()]).cast("array<string>")
        parsed = listed(spark, "text", [text]).select(
            parse_query("text", analyzer).alias("query")
        )
        normalized = array_compact(
            transform(codes, lambda code: normalize_region_code(code))
        )
        query_json, valid_codes = parsed.select(to_json("query"), normalized).first()
        self._regions = None if regions is None else sorted(set(valid_codes))
        self._clauses = from_json(lit(query_json), parsed.schema["query"].dataType)
        self._wanted = [clause["lexemes"] for clause in json.loads(query_json)]
        self._holding = F.filter(
            self._clauses, lambda clause: matches_clause("terms", clause)
        )

    def _in_regions(self, table: DataFrame) -> DataFrame:
        all_regions = self._regions is None
        return (
            table
            if all_regions
            else table.filter(col("regioncode").isin(self._regions))
        )

    def candidates(self, rows: DataFrame, index: DataFrame | None) -> DataFrame:
        """Return the candidate rows whose `postings` contain all lexemes of at least one clause.

        Only the posting lists of the query's lexemes are read. All rows are candidates if there
        is no index or if a clause has only exclusions, since it would match nearly every row.
        """
        if index is None or not all(self._wanted):
            return self._in_regions(rows)
        has_all_lexemes = exists(
            self._clauses, lambda clause: contains_all_lexemes("found", clause.lexemes)
        )
        entities = (
            self._in_regions(index)
            .filter(col("lexeme").isin(sorted(set().union(*self._wanted))))
            .groupBy("regioncode", "objectid")
            .agg(collect_set("lexeme").alias("found"))
            .filter(has_all_lexemes)
        )
        return KeySet(entities.drop("found")).among(self._in_regions(rows))

    def hits(self, rows: DataFrame) -> DataFrame:
        """Return the matching search rows, in no particular order."""
        return rows.filter(size(self._holding) > 0)

    def ranked(self, rows: DataFrame, limit: int | None = None) -> DataFrame:
        """Return all hits, or the top `limit`, with their `rank` and 1-based `place`."""
        ranks = transform(
            self._holding, lambda clause: cover_rank("terms", clause.lexemes)
        )
        return _rank_top_hits(
            self.hits(rows).withColumn("rank", array_min(ranks)), "rank", limit
        )

    def by_density(self, rows: DataFrame, limit: int | None = None) -> DataFrame:
        """Like `ranked`, but order by the cover density `distance` over all matching clauses."""
        density = let(
            self._holding.lexemes,
            lambda clause_lexemes: cover_density_distance("terms", clause_lexemes),
        )
        distance = coalesce(density, lit(math.inf).cast("float"))
        return _rank_top_hits(
            self.hits(rows).withColumn("distance", distance), "distance", limit
        )
