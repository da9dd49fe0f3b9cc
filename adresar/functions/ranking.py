"""Relevance scores and sort keys for search results.

Both scores are based on *covers*: minimal spans of positions that contain all query lexemes
(Clarke, Cormack and Tudhope, "Relevance ranking for one to three term queries", 2000).
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    array_position,
    array_remove,
    flatten,
    get,
    isnull,
    length,
    lit,
    size,
    struct,
    transform,
    when,
)

from adresar.functions.terms import find_positions
from adresar.functions.values import ColumnOrName, let

_POSITION_WEIGHT = 0.1
_SERIES_LIMIT = math.pi**2 / 6


def _cover_width_from(
    terms: ColumnOrName, start: Column, query_lexemes: Column
) -> Column:
    """Return the width of the shortest span from `start` with all lexemes, or null if none."""
    remaining_terms = F.slice(terms, start, size(terms))
    return let(
        transform(
            query_lexemes, lambda lexeme: array_position(remaining_terms, lexeme)
        ),
        lambda first_positions: when(
            array_min(first_positions) > 0, array_max(first_positions).cast("int")
        ),
    )


def cover_rank(terms: ColumnOrName, query_lexemes: Column) -> Column:
    """Compute (1 + w - k) / k for k distinct lexemes with minimum cover width w; lower is better.

    `terms` must contain all of `query_lexemes`. Returns null if `query_lexemes` is empty.
    """
    k = size(query_lexemes)

    def min_cover_width(positions: Column) -> Column:
        width_without_repeats = array_max(positions) - array_min(positions) + 1
        width_with_repeats = array_min(
            transform(
                positions, lambda start: _cover_width_from(terms, start, query_lexemes)
            )
        )
        return when(size(positions) == k, width_without_repeats).otherwise(
            width_with_repeats
        )

    return when(k == 1, 1.0).when(
        k > 1, (1 + let(find_positions(terms, query_lexemes), min_cover_width) - k) / k
    )


def get_tiebreak_keys(fts: ColumnOrName | None = "fts") -> list[ColumnOrName]:
    """Return ascending sort keys that break rank ties by shortest address, then lowest id.

    This sorts a house before its apartments. The remaining keys only make the order
    deterministic; `fts` can be None when comparing rows with identical terms.
    """
    leading_keys = [
        length("fulladdress").alias("address_length"),
        isnull("id_").alias("lacks_id"),
    ]
    trailing_keys = [
        "id_",
        "objectid",
        "regioncode",
        "fulladdress",
        "geocoder_text",
        fts,
        "record_json",
    ]
    return leading_keys + [key for key in trailing_keys if key is not None]


def cover_density_distance(terms: ColumnOrName, clause_lexemes: ColumnOrName) -> Column:
    """Compute the reciprocal of the cover density score used in full-text search ranking.

    `clause_lexemes` has one lexeme array per clause; a cover contains all lexemes of any one clause.
    A cover with m matching and g non-matching positions scores 0.1 m / (1 + g). The j-th cover
    with the same lexemes is weighted by 1 / j², and the sum over all covers is divided by the
    limit of that series. For a single cover, the result is `cover_rank` times 16.4493.
    """

    def score_cover(match_count: Column, noise: Column) -> Column:
        return _POSITION_WEIGHT * match_count / (1 + noise)

    def find_shortest_span(start: Column) -> Column:
        width = array_min(
            transform(
                clause_lexemes,
                lambda required: _cover_width_from(terms, start, required),
            )
        )
        return struct(
            start.alias("start"), width.alias("span"), (start + width).alias("end")
        )

    def filter_minimal_spans(spans: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: span.end.isNotNull()
            & ~span.end.eqNullSafe(get(spans, i + 1).end),
        )

    def build_cover(extent: Column) -> Column:
        cover_terms = F.slice(terms, extent.start, extent.span)
        matched_terms = F.filter(
            cover_terms, lambda term: array_contains(flatten(clause_lexemes), term)
        )
        return struct(
            matched_terms.alias("matching"),
            (extent.span - size(matched_terms)).alias("noise"),
        )

    def sum_cover_scores(covers: Column) -> Column:
        def weighted_score(cover: Column, i: Column) -> Column:
            occurrence = (
                i
                + 1
                - size(array_remove(F.slice(covers.matching, 1, i), cover.matching))
            )
            return score_cover(size(cover.matching), cover.noise) / (
                occurrence * occurrence
            )

        return aggregate(
            transform(covers, weighted_score), lit(0.0), lambda acc, x: acc + x
        )

    def compute_density(positions: Column) -> Column:
        is_single_cover = (size(clause_lexemes) == 1) & (
            size(positions) == size(flatten(clause_lexemes))
        )
        noise = array_max(positions) - array_min(positions) + 1 - size(positions)
        covers = transform(
            let(transform(positions, find_shortest_span), filter_minimal_spans),
            build_cover,
        )
        return when(is_single_cover, score_cover(size(positions), noise)).otherwise(
            let(covers, sum_cover_scores)
        )

    return (
        _SERIES_LIMIT
        / let(find_positions(terms, flatten(clause_lexemes)), compute_density)
    ).cast("float")
