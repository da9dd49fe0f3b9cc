"""Compare queries that have exact results with their reference implementations."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from adresar.queries import (
    quality,
    quality_sql,
    register,
    register_sql,
    search,
    search_sql,
    streams,
    text,
    text_sql,
)
from tests.support import assert_same_rows, run_sql

REFERENCE_SQL = {
    register.all_records: register_sql.ALL_RECORDS,
    register.object_lookup: register_sql.OBJECT_LOOKUP,
    register.current_versions: register_sql.CURRENT_VERSIONS,
    register.entity_labels: register_sql.ENTITY_LABELS,
    register.node_labels: register_sql.NODE_LABELS,
    register.resolved_paths: register_sql.RESOLVED_PATHS,
    register.full_addresses: register_sql.FULL_ADDRESSES,
    register.geocoder_texts: register_sql.GEOCODER_TEXTS,
    register.current_placements: register_sql.CURRENT_PLACEMENTS,
    register.address_levels: register_sql.ADDRESS_LEVELS,
    register.lookup_addresses: text_sql.CONFIRMED_ADDRESSES,
    register.division_crosswalk: register_sql.DIVISION_CROSSWALK,
    register.geocoder_export: register_sql.GEOCODER_EXPORT,
    register.subtree_counts: register_sql.SUBTREE_COUNTS,
    register.region_summary: register_sql.REGION_SUMMARY,
    register.rename_history: register_sql.RENAME_HISTORY,
    quality.duplicate_keys: quality_sql.DUPLICATE_KEYS,
    quality.ambiguous_addresses: quality_sql.AMBIGUOUS_ADDRESSES,
    quality.unresolved_path_ids: quality_sql.UNRESOLVED_PATH_IDS,
    quality.unplaced_entities: quality_sql.UNPLACED_ENTITIES,
    quality.hierarchy_faults: quality_sql.HIERARCHY_FAULTS,
    quality.version_faults: quality_sql.VERSION_FAULTS,
    quality.similar_names: quality_sql.SIMILAR_NAMES,
    text.stop_list: text_sql.STOP_LIST,
    text.request_tokens: text_sql.REQUEST_TOKENS,
    text.term_vectors: text_sql.TERM_VECTORS,
    text.address_terms: text_sql.ADDRESS_TERMS,
    text.query_terms: text_sql.QUERY_TERMS,
    text.stem_vocabulary: text_sql.STEM_VOCABULARY,
    text.lexeme_frequencies: text_sql.LEXEME_FREQUENCIES,
    search.build_search_table: search_sql.SEARCH_TABLE,
    search.build_postings: search_sql.POSTINGS,
    search.search_unranked: search_sql.UNRANKED_EXAMPLE_HITS,
    search.search_ranked: search_sql.RANKED_EXAMPLE_HITS,
    search.search_in_regions: search_sql.REGIONAL_EXAMPLE_HITS,
    search.search_hit_counts: search_sql.HIT_COUNTS,
    search.match_addresses: search_sql.BEST_MATCHES,
    search.top_candidates: search_sql.TOP_CANDIDATES,
    streams.stream_search_table: search_sql.SEARCH_TABLE,
    streams.stream_search_refresh: search_sql.SEARCH_TABLE,
}


def parametrize_queries(*queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@pytest.fixture(scope="module")
def result_of(request, spark, unruly):
    """Yield a function that returns the result of a selected query.

    The queries run concurrently because a single query leaves most cores idle on so few rows.
    """
    selected_tests = (
        item for item in request.session.items if "result_of" in item.fixturenames
    )
    queries = dict.fromkeys(item.callspec.params["query"] for item in selected_tests)
    pool = ThreadPoolExecutor(max_workers=4)
    futures = {
        query: pool.submit(lambda q: q(spark, unruly).toArrow(), query)
        for query in queries
    }
    yield lambda query: futures[query].result()
    pool.shutdown(cancel_futures=True)


@parametrize_queries(*REFERENCE_SQL)
def test_query_matches_reference_sql(result_of, unruly, query):
    expected_columns, expected_rows = run_sql(REFERENCE_SQL[query], unruly)
    assert result_of(query).column_names == expected_columns
    assert_same_rows(result_of(query), expected_rows)
