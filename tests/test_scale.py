"""Test correctness and query plan scalability with skewed keys, long chains and long sequences."""

import random
from datetime import date, timedelta
from fractions import Fraction
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import col, desc, lit

from adresar import schema, session
from adresar.operators import graph, similarity
from adresar.operators.joins import KeySet, lookup, materialize_with_join_hint
from adresar.operators.ordering import with_global_row_number, with_preceding_max
from adresar.operators.paths import resolve_paths, find_descendants
from adresar.operators.similarity import find_similar_names
from adresar.operators.timelines import build_max_value_timeline
from adresar.queries import register, search
from adresar.search import former_names
from adresar.search.matching import parse_requests
from adresar.sources.dataset import Dataset
from adresar.sources.scratch import materialize
from tests import made_up
from tests.brute import register as brute
from tests.brute.search import Searcher
from tests.support import (
    QueryExecutionTracker,
    assert_same_rows,
    configured,
    get_final_plan,
    read_tables,
    collect_stage_metrics,
)


@pytest.fixture
def as_if_large(spark):
    """Lower Spark's size thresholds so that kilobytes of data are planned like gigabytes."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with configured(spark, settings):
        yield


def make_skewed_df(spark):
    return spark.range(0, 30_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )


def test_lookup_uses_skew_join_after_grouping_by_join_key(spark, as_if_large):
    df = make_skewed_df(spark)
    assert "skew=true" in get_final_plan(lookup(df, df.groupBy("key").count(), "key"))


def test_resolve_paths_uses_skew_join_for_hot_parent_key(spark, as_if_large):
    paths_df = make_skewed_df(spark).selectExpr("array(1, key, id) AS path")
    nodes_df = spark.range(30_000).selectExpr("id AS objectid", "string(id) AS label")
    resolved_df = resolve_paths(paths_df, nodes_df, label=".")
    assert "skew=true" in get_final_plan(resolved_df)
    assert all(
        row.label == ".".join(map(str, row.path)) for row in resolved_df.collect()
    )


def test_join_side_is_broadcast_only_if_uncompressed_size_is_small(spark):
    def get_join_plan(text_length):
        right_df = spark.range(0, 99, numPartitions=1).withColumn(
            "text", lit("x" * text_length)
        )
        return get_final_plan(
            spark.range(99).join(materialize_with_join_hint(right_df), "id")
        )

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        assert "BroadcastHashJoin" in get_join_plan(10)
        assert "SortMergeJoin" in get_join_plan(1000)


def test_address_and_search_plans_avoid_python_udfs_and_cross_joins(spark, unruly):
    tracker = QueryExecutionTracker(spark)
    for query in (
        register.address_history,
        search.top_candidates,
        search.search_exclusions,
    ):
        query(spark, unruly).collect()
    plans = tracker.plans()
    assert "SortMergeJoin" in plans
    assert not any(
        name in plans for name in ("Python", "InArrow", "Cartesian", "NestedLoop")
    )


def test_global_row_numbers_are_consecutive_with_duplicate_keys(spark, as_if_large):
    numbered_df = with_global_row_number(
        make_skewed_df(spark).select("key"), [desc("key")], "place"
    )
    keys, row_numbers = zip(*numbered_df.orderBy("place").collect())
    assert row_numbers == tuple(range(1, 30_001)) and list(keys) == sorted(
        keys, reverse=True
    )


def test_running_max_propagates_across_range_partitions(spark, as_if_large):
    df = spark.range(3000).selectExpr(
        "id", "least(id % 5, 2) AS key", "hash(id) AS value"
    )
    rows = (
        with_preceding_max(df, ["key"], ["id"], col("value"), "before")
        .orderBy("id")
        .collect()
    )
    for key in range(3):
        values, preceding_maxima = zip(
            *((row.value, row.before) for row in rows if row.key == key)
        )
        assert list(preceding_maxima) == [None, *accumulate(values[:-1], max)]


def test_timeline_returns_daily_max_for_overlapping_versions(spark):
    rng = random.Random(0)
    days = [date(2079, 1, 1) + timedelta(n) for n in range(400)]
    start_offsets = [rng.randrange(10, 300) for _ in range(600)]
    versions = [
        (
            min(value % 9, 2),
            days[start],
            days[start + rng.choice([-3, 0, 1, 2, 9, 90])],
            value,
        )
        for value, start in enumerate(start_offsets)
    ]
    df = spark.createDataFrame(
        versions, "objectid int, startdate date, enddate date, value int"
    )
    timelines = build_max_value_timeline(df, col("value")).collect()
    for objectid in range(3):
        object_versions = [
            version[1:] for version in versions if version[0] == objectid
        ]
        changes = {row.day: row.winner for row in timelines if row.objectid == objectid}
        current_max = None
        for day in days:
            current_max = changes.get(day, current_max)
            active_values = (
                value for start, end, value in object_versions if start <= day < end
            )
            assert current_max == max(active_values, default=None)


def test_follow_links_handles_long_chains_cycles_and_broken_links(spark):
    links = {node: node - 1 or None for node in range(1, 301)}
    links |= {node: 400 + (node + 1) % 50 for node in range(400, 460)} | {
        500: 501,
        501: 999,
    }
    df = spark.createDataFrame(list(links.items()), "node bigint, target bigint")
    traversals = {row.node: row for row in graph.follow_links(df, trail=True).collect()}
    assert all(traversals[n].trail == list(range(1, n + 1)) for n in range(1, 301))
    assert {traversals[node].status for node in range(400, 460)} == {graph.CYCLIC}
    assert (traversals[500].status, traversals[500].last, traversals[500].steps) == (
        graph.BROKEN,
        501,
        1,
    )


def test_connected_components_handles_long_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [*pairwise(path), *((999, leaf) for leaf in range(500, 700)), (300, 300)]
    components = dict(
        graph.connected_components(
            spark.createDataFrame(edges, "a int, b int")
        ).collect()
    )
    assert components == dict.fromkeys(path, 0) | dict.fromkeys(
        [*range(500, 700), 999], 500
    )


@pytest.mark.parametrize("subset_lexemes", [1, former_names.SUBSET_LEXEMES])
def test_former_name_search_matches_beyond_inline_limit(
    spark, unruly, monkeypatch, subset_lexemes
):
    monkeypatch.setattr(former_names, "SUBSET_LEXEMES", subset_lexemes)
    data = Dataset(spark, unruly)
    parsed_df = parse_requests(data.requests, data.analyzer)
    matches_df = former_names.FormerNameSearch(data, data.analyzer, inlined=1).matches(
        parsed_df
    )
    actual_df = matches_df.select(
        "request_id", "id_", "objectid", "fulladdress", "former_lexemes"
    )
    assert_same_rows(actual_df, Searcher(read_tables(unruly)).match_former_names())


def test_finds_all_similar_names_with_skewed_signatures(spark):
    rng = random.Random(0)
    names = [
        "",
        " ",
        *("".join(rng.choices("аЁе ", k=rng.randint(1, 14))) for _ in range(900)),
    ]
    long_name = "".join(rng.choices("абвгдежзиклмн", k=250))
    names += [
        long_name,
        long_name[:200],
        long_name[::-1],
        f"{long_name[:120]}я{long_name[121:]}",
    ]
    places = [made_up.make_row("address_objects", name=name) for name in names]
    df = spark.createDataFrame(places, schema.ddl("address_objects"))
    expected = list(brute.similar_names({"address_objects": places}))
    assert len(expected) > 100
    assert_same_rows(find_similar_names(df, block_size=4), expected)


def test_dissimilar_names_sharing_a_signature_are_filtered_before_shuffle(
    spark, as_if_large
):
    rng = random.Random(0)
    stems = ["".join(rng.choices("абвгдежзиклмнопрст", k=4)) for _ in range(36)]
    names = [a + b + c for a in stems[:12] for b in stems[12:24] for c in stems[24:]]
    places = [made_up.make_row("address_objects", name=name) for name in names]
    df = spark.createDataFrame(places, schema.ddl("address_objects"))
    stages = collect_stage_metrics(spark, find_similar_names(df).collect)
    last_shuffle_rows = next(
        filter(None, (stage.shuffleWriteRecords() for stage in stages))
    )
    assert last_shuffle_rows < 3 * len(names)


def test_signatures_exclude_names_and_trigram_arrays(spark):
    names_df = spark.createDataFrame(
        [(0, ["abc", "bcd"])], "id bigint, grams array<string>"
    )
    payload_df = similarity._generate_signatures(
        names_df, Fraction(3, 5), "side"
    ).select("side.*")
    assert {type_ for _, type_ in payload_df.dtypes} == {"int", "bigint"}


@pytest.mark.parametrize("count", [3, session.PUSHED_KEYS - 1, 3000])
def test_key_lookup_is_consistent_for_in_list_and_join(spark, count):
    df = materialize(spark.range(5000).selectExpr("nullif(id, 0) AS key"))
    keys = KeySet(df.filter(f"key IS NULL OR key < {count}"))
    assert_same_rows(keys.among(df), [{"key": n or None} for n in range(count)])
    paths_df = df.selectExpr("key AS objectid", "array(NULL, key + 1) AS path")
    descendants_df = find_descendants(paths_df, keys.rows.toDF("objectid").dropna())
    assert_same_rows(descendants_df, [{"objectid": n} for n in range(1, count - 1)])
