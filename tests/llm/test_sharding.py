"""Tests for the two-pass shuffle: permutation, output files and query plan."""

import random
from collections import Counter
from itertools import product

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from adresar.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.made_up import EDGE_CASE_TEXTS, create_df
from tests.support import get_final_plan, collect_rows


def get_shuffled_positions(draws):
    order = list(range(len(draws)))
    for step, draw in enumerate(draws):
        order[step], order[draw] = order[draw], order[step]
    return [order.index(element) for element in range(len(draws))]


def places(sharded_df):
    return {
        row["doc_id"]: (row["shard"], row["slot"]) for row in collect_rows(sharded_df)
    }


def test_fisher_yates_matches_in_place_shuffle(spark):
    rng = random.Random(1)
    cases = [list(draws) for draws in product(*(range(step + 1) for step in range(5)))]
    cases += [
        [0],
        [0] * 70,
        [0, *range(299)],
        [rng.randint(0, step) for step in range(500)],
    ]
    draws_df = spark.createDataFrame([(draws,) for draws in cases], "draws array<int>")
    for row in draws_df.withColumn("places", fisher_yates(col("draws"))).collect():
        assert row.places == get_shuffled_positions(row.draws)


def test_writes_each_row_once_to_balanced_shards_with_contiguous_slots(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (8, "long " * 100_000),
        *[(9, "twice")] * 2,
    ]
    rows += [(doc_id, "a copy") for doc_id in range(10, 300)]
    write_shards(
        create_df(spark, rows), f"{tmp_path}/out", shards=7, bucket_bytes=50_000
    )
    files_per_shard = [
        sorted(shard_dir.glob("*.parquet"))
        for shard_dir in tmp_path.glob("out/shard=*")
    ]
    shards = [
        [row for file in files for row in pq.read_table(file).to_pylist()]
        for files in files_per_shard
    ]
    sizes = [len(shard) for shard in shards]
    assert len(shards) == 7 and max(sizes) - min(sizes) <= 1
    assert all(
        [row["slot"] for row in shard] == list(range(len(shard))) for shard in shards
    )
    written_rows = [(row["doc_id"], row["text"]) for shard in shards for row in shard]
    assert sorted(written_rows, key=repr) == sorted(rows, key=repr)


def test_order_depends_on_seed_but_not_partitioning(spark):
    docs = create_df(spark, [(doc_id, "same") for doc_id in range(400)])
    baseline = places(shuffle_into_shards(docs, 2, seed=1, bucket_bytes=20_000))
    assert baseline == places(
        shuffle_into_shards(docs.repartition(5), 2, 1, bucket_bytes=20_000)
    )
    assert baseline != places(shuffle_into_shards(docs, 2, seed=2, bucket_bytes=20_000))
    assert 70 < sum(baseline[doc_id][0] for doc_id in range(200)) < 130
    assert (
        170
        < sum(baseline[doc_id] < baseline[doc_id + 1] for doc_id in range(399))
        < 230
    )


def test_duplicate_rows_are_evenly_distributed_regardless_of_partitioning(spark):
    docs = create_df(
        spark, [(None, "again")] * 6000 + [(doc_id, "own") for doc_id in range(12_000)]
    )
    coalesced, repartitioned = (
        sorted(
            (row["shard"], row["slot"], row["doc_id"])
            for row in collect_rows(shuffle_into_shards(df, 6, bucket_bytes=400_000))
        )
        for df in (docs.coalesce(1), docs.repartition(5))
    )
    assert coalesced == repartitioned
    assert [assignment[:2] for assignment in coalesced] == list(
        product(range(6), range(3000))
    )
    duplicate_counts = Counter(
        shard for shard, _, doc_id in coalesced if doc_id is None
    )
    assert all(900 < duplicate_counts[shard] < 1100 for shard in range(6))


def test_rows_get_distinct_shards_when_fewer_rows_than_shards(spark):
    assignments = places(
        shuffle_into_shards(create_df(spark, [(1, "a"), (2, "b"), (3, "c")]), 24)
    )
    assert (
        len(
            {
                shard
                for shard, slot in assignments.values()
                if slot == 0 and 0 <= shard < 24
            }
        )
        == 3
    )


def test_plan_shuffles_documents_once_without_python_udfs(spark):
    plan = get_final_plan(
        shuffle_into_shards(
            create_df(spark, enumerate(EDGE_CASE_TEXTS)), 3, bucket_bytes=500
        )
    )
    _, _, documents_side = plan.partition("SortMergeJoin")
    assert documents_side.partition("Scan")[0].count("Exchange") == 1
    assert "Python" not in plan and "Arrow" not in plan
