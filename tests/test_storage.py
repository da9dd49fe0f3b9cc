"""Tests for stored tables, scratch space and exports."""

from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from adresar import schema
from adresar.sources.exports import read_csv_by_region, write_csv_by_region
from adresar.sources.location import Location
from adresar.sources.scratch import ScratchFolder, materialize, scratch_scope
from adresar.sources.table import MAX_WRITES, BatchId, Table
from tests.made_up import make_row
from tests.support import assert_same_rows, collect_rows

EDGE_CASE_TEXTS = [" Д'Арк ", 'a "b", \\"c\\', "line\r\nbreak\r", "#", "null", "\t"]


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        Location(spark, tmp_path),
        "id bigint, regioncode string",
        "regioncode",
        key="id",
    )


def make_region_df(spark, region_code, id_):
    return spark.range(id_, id_ + 1).select(lit(region_code).alias("regioncode"), "id")


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


def test_batch_append_is_idempotent_per_writer(spark, table):
    for id_, batch_id in enumerate(
        [BatchId("a", 0), BatchId("a", 0), BatchId("b", 0), BatchId("a", 1)]
    ):
        table.append(make_region_df(spark, "07", id_), batch_id)
    assert collect_sorted_rows(table.read()) == [(0, "07"), (2, "07"), (3, "07")]


def test_replace_keys_does_not_rewrite_files(spark, table):
    table.append(make_region_df(spark, "7", 1).union(make_region_df(spark, "17", 2)))
    snapshot_df = table.read()
    table.replace_keys(spark.range(1, 2), make_region_df(spark, "42", 1))
    table.append(make_region_df(spark, "5", 1))

    assert collect_sorted_rows(table.read()) == [(1, "42"), (1, "5"), (2, "17")]
    assert set(snapshot_df.inputFiles()) < set(table.read().inputFiles())
    assert collect_sorted_rows(snapshot_df) == [(1, "7"), (2, "17")]
    table.overwrite(table.read())
    assert (
        len(table.unused_folders()) == 4 and len(collect_sorted_rows(table.read())) == 3
    )


def test_compaction_merges_small_writes_and_skips_large_write(spark, table):
    large_df = spark.range(50_000).selectExpr(
        "if(id < 99, id, xxhash64(id)) AS id", "'7' regioncode"
    )
    table.append(large_df)
    initial_files = set(table.read().inputFiles())
    for id_ in range(MAX_WRITES + 1):
        table.replace_keys(
            spark.range(id_, id_ + 1), make_region_df(spark, "42", id_ + 1)
        )

    reloaded_df = Table(
        table.location, "id bigint, regioncode string", "regioncode", key="id"
    ).read()
    assert initial_files < set(reloaded_df.inputFiles())
    assert (
        len({file.partition("write=")[2][:13] for file in reloaded_df.inputFiles()})
        == 3
    )
    last_id = MAX_WRITES + 1
    assert collect_sorted_rows(reloaded_df.filter(col("id").between(0, last_id))) == [
        (last_id, "42"),
        (last_id, "7"),
    ]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(make_region_df(spark, "7", 1))
    failing_df = spark.range(8).selectExpr(
        "id", "if(id < 7, '7', raise_error('x')) AS regioncode"
    )
    with pytest.raises(PySparkException):
        table.overwrite(failing_df)
    assert collect_sorted_rows(table.read()) == [(1, "7")]


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    unscoped_folder = ScratchFolder(spark)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert unscoped_folder.uri.startswith(Location(spark, checkpoint_dir).uri)
    with scratch_scope(spark):
        scoped_file = Path(urlsplit(materialize(spark.range(1)).inputFiles()[0]).path)
        assert scoped_file.exists()
    assert (
        not scoped_file.exists() and Path(urlsplit(unscoped_folder.uri).path).exists()
    )


def test_csv_round_trip_preserves_text(spark, tmp_path):
    df = spark.createDataFrame(
        [("7", text) for text in EDGE_CASE_TEXTS], "regioncode string, t string"
    )
    write_csv_by_region(df, f"{tmp_path}/out")
    assert_same_rows(
        read_csv_by_region(spark, f"{tmp_path}/out", df.schema), collect_rows(df)
    )
