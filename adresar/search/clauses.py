"""Find the index entries that match each distinct clause in a DataFrame of queries.

A *closed* clause requires at least one lexeme, so its hits can be looked up in the index. An *open*
clause contains only exclusions and matches nearly every entry, so its hits are never enumerated.
A clause's *positive part* (see `demand`) is its required lexemes and phrases, without exclusions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    flatten,
    posexplode_outer,
    size,
    struct,
    to_json,
)

from adresar.functions.query_syntax import build_clause, matches_clause
from adresar.functions.values import ColumnOrName, hash_text
from adresar.operators.joins import BloomFilter
from adresar.search.index import AddressIndex


def is_open(asked: Column) -> Column:
    """Return whether the clause has no required lexemes."""
    return size(asked.lexemes) == 0


def demand(asked: Column) -> Column:
    """Return the clause with its exclusions removed."""
    return build_clause(asked.lexemes, asked.phrases)


def hash_key(*cols: ColumnOrName) -> Column:
    """Hash columns of any size and type into a compact join key."""
    columns = (F.col(col) if isinstance(col, str) else col for col in cols)
    return hash_text(
        to_json(struct(*(col.alias(f"_{i}") for i, col in enumerate(columns))))
    )


def explode_clauses(asked: DataFrame) -> DataFrame:
    """Explode `query` into one row per `clause`, with its zero-based `slot` and `clause_key`.

    A query with no clauses produces one row with nulls in these columns.
    """
    clauses = asked.select("*", posexplode_outer("query").alias("slot", "clause"))
    return clauses.withColumn("clause_key", hash_text(to_json("clause")))


def explode_plain_clauses(parsed_requests: DataFrame) -> DataFrame:
    """Apply `explode_clauses` to plain (words-only) requests, producing one row per request."""
    return explode_clauses(
        parsed_requests.filter("plain").select("request_id", "query")
    )


def find_candidate_groups(
    index: AddressIndex, clauses: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Pair each distinct closed `clause` with every index group that may contain its hits."""
    closed_clauses = clauses.filter(~is_open(F.col("clause"))).select(
        "clause_key", "clause", *carry
    )
    return index.locate(closed_clauses.distinct(), "clause_key", "clause.lexemes")


def single_hits(
    index: AddressIndex, located: DataFrame, only: BloomFilter | None = None
) -> DataFrame:
    """Pair each located clause with its matching entries, prefiltering clauses by `only` if given."""
    return index.fetch(located, only).filter(matches_clause("terms", F.col("clause")))


def merged_hits(
    index: AddressIndex, located: DataFrame, apart_by: Sequence[str] = ()
) -> DataFrame:
    """Like `single_hits`, but hits of equal rank may be merged into one row; see `fetch_merged`."""
    clause = F.col("clause")
    referenced_lexemes = flatten(
        concat(
            array(clause.lexemes),
            clause.phrases,
            clause.excluded.lexemes,
            flatten(clause.excluded.phrases),
        )
    )
    return index.fetch_merged(located, referenced_lexemes, apart_by).filter(
        matches_clause("terms", clause)
    )


def clause_hits(
    index: AddressIndex, clauses: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Pair each distinct closed `clause` with every index entry it matches.

    The `carry` columns are passed through to every hit to avoid a later join. Rows with the same
    `clause_key` must have the same values in these columns.
    """
    return single_hits(index, find_candidate_groups(index, clauses, carry))
