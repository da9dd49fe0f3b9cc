"""Queries that build the search tables and run single-text searches or batch request matching."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from adresar.functions.values import join_with_commas, normalize_region_code
from adresar.operators.joins import lookup
from adresar.operators.placements import ADDRESS_LEVELS, build_address_levels
from adresar.operators.search_rows import SEARCH_COLUMNS, build_search_rows
from adresar.plans.search_tables import SearchTables
from adresar.plans.warehouse import Warehouse
from adresar.search import counting, matching, spelling
from adresar.search.density import count_hits_by_distance
from adresar.search.former_names import FormerNameSearch
from adresar.search.index import counting_index, matching_index, shortlist_index
from adresar.search.partial import find_partial_matches
from adresar.session import run_concurrently
from adresar.sources.dataset import Dataset
from adresar.sources.exports import write_json_lines
from adresar.sources.scratch import ScratchFolder, materialize

UNRANKED_EXAMPLE = "велмарская тормезина 7"
RANKED_EXAMPLE = "зурмель тормезина 7а"
REGIONAL_EXAMPLE = 'тормезина 1 or "ярвила тормезина" -7'
EXAMPLE_REGIONS = ("07", "42", "63")

_HIT_COLUMNS = ("id_", "objectid", "fulladdress")


def _build_search_tables(
    spark: SparkSession, folder: str, flat: bool = False, indexed: bool = False
) -> SearchTables:
    data = Dataset(spark, folder)
    search_tables = SearchTables(Warehouse.temporary(spark), flat, indexed)
    search_tables.rebuild(data, data.analyzer)
    return search_tables


def _prepare_search_inputs(
    data: Dataset, build_index: Callable, all_tokens: bool = False
) -> list:
    """Return the parsed requests and `build_index(rows, analyzer)`, using the same analyzer."""
    analyzer = replace(data.analyzer, all_tokens=all_tokens)
    return run_concurrently(
        data.spark,
        lambda: matching.parse_requests(data.requests, analyzer),
        lambda: build_index(build_search_rows(data, analyzer), analyzer),
    )


def _prepare_requests_and_vocabulary(data: Dataset) -> list:
    return _prepare_search_inputs(data, lambda rows, _: spelling.vocabulary(rows))


def build_search_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the flat and region-partitioned search tables, and read the partitioned one back."""
    return (
        _build_search_tables(spark, folder, flat=True)
        .partitioned.read()
        .select(*SEARCH_COLUMNS)
    )


def quarantined_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hierarchy rows excluded from the search table, with their rejection reasons."""
    quarantined = _build_search_tables(spark, folder).quarantine.read()
    return quarantined.select("id_", "objectid", "regioncode", "fulladdress", "reasons")


def build_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Store the inverted index of the search table, with its analyzer, and read it back."""
    search_tables = _build_search_tables(spark, folder, indexed=True)
    position_columns = {
        "positions": join_with_commas("positions"),
        "occurrences": size("positions"),
    }
    return search_tables.postings.read().withColumns(position_columns)


def search_unranked(
    spark: SparkSession, folder: str, text: str = UNRANKED_EXAMPLE
) -> DataFrame:
    """Return every address in the stored search table that matches a free-text query."""
    return (
        _build_search_tables(spark, folder, indexed=True)
        .find(text)
        .select(*_HIT_COLUMNS, "fts", "geocoder_text")
    )


def search_ranked(
    spark: SparkSession,
    folder: str,
    text: str = RANKED_EXAMPLE,
    limit: int | None = None,
) -> DataFrame:
    """Return addresses in the stored search table that match a free-text query, best first."""
    hits = _build_search_tables(spark, folder, indexed=True).search(text, limit)
    return hits.select("place", *_HIT_COLUMNS, "fts", "geocoder_text", "rank")


def search_in_regions(
    spark: SparkSession,
    folder: str,
    text: str = REGIONAL_EXAMPLE,
    regions: Sequence[str] | None = EXAMPLE_REGIONS,
    limit: int | None = None,
) -> DataFrame:
    """Run a free-text query in the given regions and rank the hits across all of them."""
    hits = _build_search_tables(spark, folder, indexed=True).search(
        text, limit, regions
    )
    return hits.select(
        "place",
        "id_",
        "objectid",
        "regioncode",
        "fulladdress",
        "fts",
        "geocoder_text",
        "rank",
    )


def match_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Store the best-matching register record for each request, keeping unmatched requests."""
    matches_table = matching.answers_table(ScratchFolder(spark))
    matches_table.overwrite(
        matching.find_best_matches(
            *_prepare_search_inputs(Dataset(spark, folder), matching_index)
        )
    )
    return matches_table.read()


def match_all_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Find best matches with all tokens indexed, so 7а, 4/2 and Latin words are searchable."""
    search_inputs = _prepare_search_inputs(
        Dataset(spark, folder), matching_index, all_tokens=True
    )
    return matching.find_best_matches(*search_inputs).select(
        "request_id", "matched", *_HIT_COLUMNS, "rank"
    )


def match_in_region(spark: SparkSession, folder: str) -> DataFrame:
    """Find best matches, restricted to each request's region when its region code is valid."""
    parsed, index = _prepare_search_inputs(Dataset(spark, folder), matching_index)
    region = normalize_region_code("regioncode")
    request_regions = parsed.select("request_id", region.alias("searched_region"))
    matches = request_regions.join(
        matching.find_best_matches(parsed, index, region), "request_id"
    )
    return matches.select(*request_regions.columns, "matched", *_HIT_COLUMNS, "rank")


def top_candidates(spark: SparkSession, folder: str, length: int = 5) -> DataFrame:
    """Return the top `length` distinct entities per request, for review or a pick list."""
    search_inputs = _prepare_search_inputs(
        Dataset(spark, folder), partial(shortlist_index, length=length)
    )
    return matching.find_top_candidates(*search_inputs, length).select(
        "request_id", "place", *_HIT_COLUMNS, "rank"
    )


def search_by_density(spark: SparkSession, folder: str) -> DataFrame:
    """Group each request's hits by cover-density distance, as used by database ranking indexes.

    Returns one row per request and distance, with the hit count and the first hit. To list every
    hit for a single query, use `SearchTables.search_by_density`.
    """
    hit_counts = count_hits_by_distance(
        *_prepare_search_inputs(Dataset(spark, folder), matching_index)
    )
    return hit_counts.select(
        "request_id", "distance", "hit_count", "place", *_HIT_COLUMNS, "geocoder_text"
    )


def parse_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Write each request's best match as JSON Lines, split by address level, and read it back."""
    data = Dataset(spark, folder)
    matches = matching.find_best_matches(*_prepare_search_inputs(data, matching_index))
    matches = materialize(matches.select("request_id", "objectid"))
    structured = lookup(matches, build_address_levels(data, only=matches), "objectid")
    structured = structured.select("request_id", "objectid", *ADDRESS_LEVELS)
    output_uri = (ScratchFolder(spark) / "addresses").uri
    write_json_lines(structured, output_uri)
    return spark.read.json(output_uri, structured.schema)


def requests_by_address(spark: SparkSession, folder: str) -> DataFrame:
    """Group request text variants by the register entity they match."""
    parsed, index = _prepare_search_inputs(Dataset(spark, folder), matching_index)
    return matching.count_requests_by_entity(
        parsed, matching.find_best_matches(parsed, index)
    )


def match_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily accuracy of best matches against caller-confirmed entities."""
    parsed, index = _prepare_search_inputs(Dataset(spark, folder), matching_index)
    return matching.compute_daily_accuracy(
        parsed, matching.find_best_matches(parsed, index)
    )


def match_former_names(spark: SparkSession, folder: str) -> DataFrame:
    """Match plain requests to current addresses, allowing former street and town names."""
    data = Dataset(spark, folder)
    parsed, search = run_concurrently(
        spark,
        partial(matching.parse_requests, data.requests, data.analyzer),
        partial(FormerNameSearch, data, data.analyzer),
    )
    return search.matches(parsed).select("request_id", *_HIT_COLUMNS, "former_lexemes")


def match_partial(spark: SparkSession, folder: str) -> DataFrame:
    """Find partial matches for unmatched requests by dropping one term, such as a postcode."""
    partial_matches = find_partial_matches(
        *_prepare_search_inputs(Dataset(spark, folder), matching_index)
    )
    return partial_matches.select("request_id", "dropped_lexeme", *_HIT_COLUMNS, "rank")


def unknown_request_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return out-of-vocabulary request terms, which appear in no address."""
    return spelling.find_unknown_lexemes(
        *_prepare_requests_and_vocabulary(Dataset(spark, folder))
    )


def typo_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Find spelling corrections for request terms in the register's vocabulary."""
    return spelling.find_corrections(
        *_prepare_requests_and_vocabulary(Dataset(spark, folder))
    )


def match_with_typos(spark: SparkSession, folder: str) -> DataFrame:
    """Find best matches after applying spelling corrections."""
    parsed, index = _prepare_search_inputs(Dataset(spark, folder), matching_index)
    corrections = spelling.find_corrections(
        parsed, spelling.vocabulary(index.entries, col("row_count"))
    )
    parsed = spelling.apply_corrections(parsed, corrections)
    correction_counts = parsed.select("request_id", "corrected_count")
    matches = correction_counts.join(
        matching.find_best_matches(parsed, index), "request_id"
    )
    return matches.select(*correction_counts.columns, "matched", *_HIT_COLUMNS, "rank")


def search_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the search rows matching each request, using the full query syntax."""
    counter = counting.HitCounter(
        *_prepare_search_inputs(Dataset(spark, folder), counting_index)
    )
    return counter.per_query().select("request_id", "hit_count", "active_hit_count")


def search_all_words(spark: SparkSession, folder: str) -> DataFrame:
    """Count hits by region for each plain request."""
    return counting.count_hits_by_region(
        *_prepare_search_inputs(Dataset(spark, folder), counting_index)
    )


def search_alternatives(spark: SparkSession, folder: str) -> DataFrame:
    """Count the hits added by each alternative in requests that use `or`."""
    return counting.count_alternative_gains(
        *_prepare_search_inputs(Dataset(spark, folder), counting_index)
    )


def search_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Count the addresses excluded by negation (`-`) in requests that use it."""
    return counting.count_exclusion_losses(
        *_prepare_search_inputs(Dataset(spark, folder), counting_index)
    )


def search_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Count hits for each quoted phrase, both as a phrase and with its terms in any order."""
    data = Dataset(spark, folder)
    index = counting_index(build_search_rows(data, data.analyzer), data.analyzer)
    return counting.count_phrase_hits(data.requests, index)
