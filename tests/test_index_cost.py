"""Test the shuffle volume of search operations."""

import pytest

from adresar import schema
from adresar.functions.terms import Analyzer
from adresar.operators import joins
from adresar.operators.placements import build_address_levels
from adresar.search.counting import HitCounter
from adresar.search.index import matching_index, shortlist_index
from adresar.search.matching import match_requests, parse_requests, find_top_candidates
from adresar.sources.scratch import ScratchFolder
from tests.support import (
    assert_same_rows,
    configured,
    measure_shuffle_bytes,
    collect_stage_metrics,
)

NUM_HOUSES = 3000


def test_unmatched_address_payloads_are_not_shuffled(spark):
    # Each synthetic address has a 1 KB payload of hashes, which do not compress.
    addresses_df = spark.range(3000).selectExpr(
        "id AS id_",
        "id AS objectid",
        "'7' AS regioncode",
        "string(id) AS fulladdress",
        "'' AS geocoder_text",
        "array_join(transform(sequence(1, 16), n -> sha2(concat(n, ' ', id), 0)), '') record_json",
        "array('мир', string(id)) AS terms",
    )
    requests_df = spark.sql("SELECT 1L AS request_id, 'мира 77' AS request_text")

    def run_search():
        matches_df = match_requests(
            requests_df, matching_index(addresses_df, Analyzer())
        )
        assert [row.objectid for row in matches_df.collect()] == [77]

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert measure_shuffle_bytes(spark, run_search) < 600_000


def test_undersized_bloom_filter_has_no_false_negatives_or_lost_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", 8)
    df = spark.range(2000).selectExpr("nullif(id, 0) AS key")
    bloom_filter = joins.BloomFilter(
        df.filter("key IS NULL OR key < 200").selectExpr("int(key) AS key")
    )
    candidate_keys = {row.key for row in bloom_filter.passing(df).collect()}
    assert {None, *range(1, 200)} < candidate_keys and len(candidate_keys) < 1500
    assert_same_rows(
        bloom_filter.others(df),
        [{"key": n} for n in range(1, 2000) if n not in candidate_keys],
    )


@pytest.fixture(scope="module")
def street(spark):
    """Build an index of one street, with 50 entries for the first object and two for every other."""
    addresses_df = spark.range(0, NUM_HOUSES, numPartitions=1).selectExpr(
        "id AS id_",
        "if(id < 50, 0, id DIV 2) AS objectid",
        "'7' AS regioncode",
        *(f"'' AS {name}" for name in ("fulladdress", "geocoder_text", "record_json")),
        "array('дон', 'мир', 'вал', string(id)) AS terms",
    )
    return shortlist_index(addresses_df, Analyzer(stemming=False), 5)


def make_search_requests(spark, *texts):
    requests_df = joins.listed(spark, "request_text", texts).selectExpr(
        "*", "hash(*) AS request_id"
    )
    return parse_requests(requests_df, Analyzer(stemming=False))


def collect_with_max_shuffle_rows(spark, query):
    """Run a query and return its rows and the maximum shuffle records written by any stage."""
    rows = []
    stages = collect_stage_metrics(spark, lambda: rows.extend(query().collect()))
    return rows, max(stage.shuffleWriteRecords() for stage in stages)


def test_top_candidates_does_not_shuffle_every_hit(spark, street):
    parsed_df = make_search_requests(spark, "дон", "мир", "вал")
    rows, max_shuffle_rows = collect_with_max_shuffle_rows(
        spark, lambda: find_top_candidates(parsed_df, street, 5).select("place", "id_")
    )
    assert sorted(rows) == sorted(3 * list(enumerate([0, 50, 52, 54, 56], 1)))
    assert max_shuffle_rows < NUM_HOUSES


def test_saving_index_does_not_shuffle_entries(spark, street):
    rows, max_shuffle_rows = collect_with_max_shuffle_rows(
        spark, lambda: street.save(ScratchFolder(spark)).entries
    )
    assert sorted(rows) == sorted(street.entries.collect())
    assert max_shuffle_rows < NUM_HOUSES


def test_counting_broad_queries_does_not_shuffle_hits(spark, street):
    counter = HitCounter(
        make_search_requests(spark, "дон -7", "мир or 7", "вал -7 -8"), street
    )
    rows, max_shuffle_rows = collect_with_max_shuffle_rows(spark, counter.per_query)
    assert sorted(row.hit_count for row in rows) == [
        NUM_HOUSES - 2,
        NUM_HOUSES - 1,
        NUM_HOUSES,
    ]
    assert max_shuffle_rows < NUM_HOUSES


def test_address_levels_for_few_ids_do_not_shuffle_register(spark):
    def make_table(name, num_rows, /, **values):
        fields = spark.createDataFrame([], schema.ddl(name)).dtypes
        values |= {"objectid": "id", "isactive": "true", "isactual": "true"}
        columns = (
            f"CAST({values.get(column, 'NULL')} AS {dtype}) AS `{column}`"
            for column, dtype in fields
        )
        return spark.range(0, num_rows, numPartitions=1).selectExpr(*columns)

    register = {name: make_table(name, 0) for name in schema.ENTITY_TABLES} | {
        "address_objects": make_table("address_objects", 1, name="'Мира'", level="8"),
        "houses": make_table("houses", NUM_HOUSES, housenum="id"),
        schema.HIERARCHY: make_table(schema.HIERARCHY, NUM_HOUSES, path="array(0, id)"),
    }
    object_ids_df = spark.sql("SELECT explode(array(7, 7, NULL)) AS objectid")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rows, max_shuffle_rows = collect_with_max_shuffle_rows(
            spark, lambda: build_address_levels(register, object_ids_df)
        )
    assert [(row.objectid, row.street, row.house) for row in rows] == [(7, "Мира", "7")]
    assert max_shuffle_rows < 10


def test_located_request_excludes_group_terms(spark, street):
    located_df = street.locate(
        spark.sql("SELECT 1 key, array('7', 'мир') wanted"), "key", "wanted"
    )
    assert "дон" not in str(located_df.collect())
    assert [row.id_ for row in street.fetch(located_df).collect()] == [7]
