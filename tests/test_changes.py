"""Test that incremental updates are order-independent and their cost scales with the batch size."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from adresar.operators.search_rows import SEARCH_COLUMNS
from adresar.plans.search_tables import SearchTables
from adresar.plans.warehouse import Warehouse
from adresar.schema import REGISTER_TABLES
from adresar.sources.dataset import Dataset
from adresar.sources.scratch import ScratchFolder
from adresar.sources.table import BatchId
from adresar.streaming.houses import CurrentHouseUpserter
from adresar.streaming.search_rows import SearchRepairer
from tests.brute import expected, register
from tests.support import assert_same_rows, get_data_dir, read_tables

FUTURE_DATE = date(2030, 1, 1)
parametrize_arrival_order = pytest.mark.parametrize(
    "wave",
    ["if(updatedate > '2020-01-01', 0, changeid)", "pmod(hash(*), 3)"],
    ids=["newest_first", "shuffled"],
)


def process_in_batches(job, df, batch_expr):
    for batch_number in range(3):
        job.process(
            df.filter(expr(batch_expr) == batch_number), BatchId("test", batch_number)
        )


class TableSnapshot:
    """A point-in-time snapshot of a table's data files and row count."""

    def __init__(self, table):
        self.table = table
        self.files = set(table.read().inputFiles())
        self.rows = table.read().count()

    def assert_small_change(self):
        """Assert that no file was rewritten and new files hold under 10% of the original row count."""
        current_files = set(self.table.read().inputFiles())
        num_added_rows = sum(
            pq.read_metadata(file).num_rows for file in current_files - self.files
        )
        assert self.files < current_files and 0 < num_added_rows < self.rows / 10


@parametrize_arrival_order
def test_house_upsert_is_order_independent(spark, unruly, wave):
    upserter = CurrentHouseUpserter(ScratchFolder(spark))
    process_in_batches(upserter, Dataset(spark, unruly)["houses"], wave)
    assert_same_rows(
        upserter.current.read(), expected.current_houses(read_tables(unruly))
    )


@parametrize_arrival_order
def test_search_repair_is_order_independent_and_idempotent(spark, unruly, wave):
    data = Dataset(spark, unruly)
    warehouse = Warehouse.temporary(spark)
    search_tables = SearchTables(warehouse, flat=False)
    repairer = SearchRepairer(search_tables, data, warehouse.table("address_objects"))
    search_tables.rebuild(repairer.register(), data.analyzer)
    process_in_batches(repairer, data["address_objects"], wave)
    stored_df = search_tables.partitioned.read().select(*SEARCH_COLUMNS)
    assert_same_rows(stored_df, register.search_rows(read_tables(unruly)))

    version_before_replay = search_tables.partitioned.version()
    repairer.process(data["address_objects"], BatchId("test", 3))
    assert search_tables.partitioned.version() == version_before_replay


def test_small_house_batch_has_low_write_amplification(spark):
    versions_df = Dataset(spark, get_data_dir("sf0.01"))["houses"]
    upserter = CurrentHouseUpserter(ScratchFolder(spark))
    upserter.process(versions_df, BatchId("test", 0))
    snapshots = [TableSnapshot(upserter.current), TableSnapshot(upserter.versions)]
    updates_df = (
        versions_df.orderBy(F.hash("id_"))
        .limit(100)
        .withColumn("updatedate", lit(FUTURE_DATE))
    )
    upserter.process(updates_df, BatchId("test", 1))
    for snapshot in snapshots:
        snapshot.assert_small_change()
