"""Finding today's address by a name that a street or town used to have.

A place's *former* lexemes are those of any of its versions that its current name lacks. Most
places have a few or none, and these are indexed with every address below them. A place with very
many would swell each of those addresses, so they only get a *mark* that names the place, and a
request trades the lexemes that such a place supplies for its mark.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    translate,
)

from adresar.functions.terms import Analyzer, contains_all_lexemes, lexemes
from adresar.functions.values import join_with_commas, hash_text
from adresar.operators import Register
from adresar.operators.joins import lookup, union_by_name
from adresar.operators.search_rows import (
    filter_accepted,
    build_address_parts,
    derive_search_rows,
)
from adresar.schema import HIERARCHY, OBJECT
from adresar.search.clauses import explode_plain_clauses
from adresar.search.index import matching_index
from adresar.search.matching import join_entry_rows
from adresar.sources.scratch import materialize

SUBSET_LEXEMES = 6


def _subsets(items: Column) -> Column:
    return aggregate(
        items,
        array(array()).cast("array<array<string>>"),
        lambda sets, item: concat(
            sets, transform(sets, lambda one: array_append(one, item))
        ),
    )


def _mark(place_ids: str) -> Column:
    """Some ids spelt in capital letters, so as to pass for a word that no text can yield."""
    return translate(
        join_with_commas(array_distinct(place_ids)), "0123456789", "ABCDEFGHIJ"
    )


def _materialize_former_lexemes(
    places: DataFrame, parts: DataFrame, analyzer: Analyzer
) -> DataFrame:
    """Store each place's former lexemes, one per row, with the `count` that the place has."""
    ever = places.select(
        "objectid", explode(lexemes(analyzer.terms("name"))).alias("lexeme")
    )
    current = parts.select("objectid", explode("terms").alias("lexeme"))
    former = materialize(
        ever.distinct().join(current, ["objectid", "lexeme"], "left_anti")
    )
    return materialize(lookup(former, former.groupBy("objectid").count(), "objectid"))


class FormerNameSearch:
    """A register indexed under current and former names; up to `inlined` lexemes per place."""

    def __init__(self, register: Register, analyzer: Analyzer, inlined: int = 32):
        parts = build_address_parts(register, analyzer)
        former = _materialize_former_lexemes(register[OBJECT.table], parts, analyzer)
        self._traded = former.filter(col("count") > inlined)

        few = former.filter(col("count") <= inlined).groupBy("objectid")
        additions = union_by_name(
            [
                few.agg(sort_array(collect_list("lexeme")).alias("former")),
                self._traded.groupBy("objectid").agg(array("objectid").alias("marked")),
            ]
        )
        widened = materialize(parts.join(additions, "objectid", "full"))
        # Regions are of no account here, not even in breaking ties.
        rows = filter_accepted(
            derive_search_rows(register[HIERARCHY], widened)
        ).withColumn("regioncode", lit(""))
        self._found_by = concat("terms", "former", array(_mark("marked")))
        self._index = matching_index(
            rows, analyzer, ["former", "marked"], self._found_by
        )

    def _attempts(self, asked: DataFrame) -> DataFrame:
        """The ways to answer each clause: with its own lexemes, and after each possible trade.

        An attempt looks for the lexemes `sought`. It needs as many former lexemes as it has
        `conceded`, plus those of `checked` that an address lacks. An address may well hold some
        of the supplied lexemes itself, so each subset of them is conceded in turn; that leaves
        attempts which many clauses have in common.
        """
        marks = self._index.entries.select(
            _mark("marked").alias("mark"), "marked"
        ).distinct()
        marked = marks.select("mark", explode("marked").alias("objectid"))
        supplies = (
            asked.select("clause_key", explode("lexemes").alias("lexeme"))
            .transform(lookup, self._traded, "lexeme", "inner")
            .transform(lookup, marked, "objectid", "inner")
            .groupBy("clause_key", "mark")
            .agg(sort_array(collect_set("lexeme")).alias("supplied"))
        )
        # Beyond the first few, supplied lexemes are neither sought nor conceded, only checked.
        first_few = F.slice("supplied", 1, SUBSET_LEXEMES)
        sought = array_except("checked", array_except("supplied", first_few))
        trades = (
            asked.join(supplies, "clause_key")
            .withColumn("subset", explode(_subsets(first_few)))
            .withColumn("checked", array_except("lexemes", "subset"))
            .select(
                "clause_key", size("subset"), "checked", concat(sought, array("mark"))
            )
        )
        own = asked.select("clause_key", lit(0), "lexemes", "lexemes")
        attempts = own.union(trades).toDF("clause_key", "conceded", "checked", "sought")
        return attempts.withColumn(
            "probe_key", hash_text(to_json(struct("checked", "sought")))
        )

    def matches(self, parsed: DataFrame) -> DataFrame:
        """For each plain request: the address that needs the fewest `former_lexemes` to match."""
        uses = explode_plain_clauses(parsed)
        asked = uses.select("clause_key", "clause.lexemes").distinct()
        attempts = materialize(self._attempts(asked))
        probes = attempts.select("probe_key", "checked", "sought").distinct()
        firsts = (
            self._index.fetch(self._index.locate(probes, "probe_key", "sought"))
            .filter(contains_all_lexemes(self._found_by, "sought"))
            .groupBy(
                "probe_key", size(array_except("checked", "terms")).alias("lacking")
            )
            .agg(F.min("entry_id").alias("entry_id"))
        )
        best = (
            lookup(attempts, firsts, "probe_key", "inner")
            .groupBy("clause_key")
            .agg(
                expr(
                    "min(struct(conceded + lacking AS former_lexemes, entry_id)) AS hit"
                )
            )
        )
        found = lookup(uses, best, "clause_key").select("request_id", "hit.*")
        return join_entry_rows(found, self._index)
