"""Run the streaming jobs by replaying a table in batches, with a stop and restart between them."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from adresar.functions.values import join_with_commas
from adresar.operators.copies import count_row_occurrences
from adresar.operators.search_rows import SEARCH_COLUMNS, build_search_rows
from adresar.plans import merging
from adresar.plans.loading import Delivery
from adresar.plans.search_tables import SearchTables
from adresar.plans.warehouse import Warehouse
from adresar.schema import HIERARCHY, HOUSE, OBJECT, REGISTER_TABLES
from adresar.search.index import AddressIndex, counting_index, matching_index
from adresar.session import run_concurrently
from adresar.sources.dataset import Dataset
from adresar.sources.scratch import ScratchFolder
from adresar.streaming.dumps import DumpImporter
from adresar.streaming.houses import CurrentHouseUpserter
from adresar.streaming.replay import replay_rows, replay_files
from adresar.streaming.requests import MissMonitor, RequestMatcher
from adresar.streaming.search_rows import SearchAppender, SearchRepairer


def _build_and_save_index(data: Dataset, build_index: Callable) -> AddressIndex:
    return build_index(build_search_rows(data, data.analyzer), data.analyzer).save(
        ScratchFolder(data.spark)
    )


def stream_search_table(spark: SparkSession, folder: str) -> DataFrame:
    """Populate the search table from a stream of hierarchy rows."""
    data = Dataset(spark, folder)
    search_tables = SearchTables(Warehouse.temporary(spark), flat=False)
    replay_rows(
        data[HIERARCHY],
        "updatedate",
        SearchAppender(search_tables, data, data.analyzer),
    )
    return search_tables.partitioned.read().select(*SEARCH_COLUMNS)


def stream_search_both_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write one stream to the partitioned and flat search tables and count row occurrences in each.

    The stream is also stopped once between the two writes of a micro-batch.
    """
    data = Dataset(spark, folder)
    search_tables = SearchTables(Warehouse.temporary(spark))
    appender = SearchAppender(search_tables, data, data.analyzer)
    appender.request_stop()
    replay_rows(data[HIERARCHY], "updatedate", appender)
    tables = {
        "partitioned_copies": search_tables.partitioned,
        "flat_copies": search_tables.flat,
    }
    rows_by_table = {
        name: table.read().select(*SEARCH_COLUMNS) for name, table in tables.items()
    }
    return count_row_occurrences(rows_by_table)


def stream_search_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the search table without address objects, then refresh it as they stream in."""
    data = Dataset(spark, folder)
    warehouse = Warehouse.temporary(spark)
    search_tables = SearchTables(warehouse, flat=False)
    repairer = SearchRepairer(search_tables, data, warehouse.table(OBJECT.table))
    search_tables.rebuild(repairer.register(), data.analyzer)
    replay_rows(data[OBJECT.table], "updatedate", repairer)
    return search_tables.partitioned.read().select(*SEARCH_COLUMNS)


def maintain_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Update the inverted index from a stream of hierarchy rows, then from a merged delivery."""
    data = Dataset(spark, folder)
    warehouse = Warehouse.temporary(spark)
    search_tables = SearchTables(warehouse, flat=False, indexed=True)
    search_tables.rebuild(warehouse, data.analyzer)
    tables = merging.MERGED_TABLES
    delivery, *_ = run_concurrently(
        spark,
        lambda: Delivery.read(spark, data.delivery_folders(tables), tables),
        lambda: warehouse.take_over(data, REGISTER_TABLES),
        lambda: replay_rows(
            data[HIERARCHY],
            "updatedate",
            SearchAppender(search_tables, data, data.analyzer),
        ),
    )
    merging.merge_delivery(warehouse, delivery)
    merging.refresh_search(warehouse, search_tables)
    position_columns = {
        "positions": join_with_commas("positions"),
        "occurrences": size("positions"),
    }
    return search_tables.postings.read().withColumns(position_columns)


def stream_dump_import(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest XML files into the typed tables as they arrive."""
    warehouse = Warehouse.temporary(spark)
    importer = DumpImporter(warehouse, ScratchFolder(spark).uri)
    replay_files(Dataset(spark, folder)["dump_files"], importer)
    return warehouse.records().select(
        "file_path", "table_name", "id_", "objectid", "updatedate", "isactive"
    )


def stream_house_upserts(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert a stream of house versions into the current houses table."""
    upserter = CurrentHouseUpserter(ScratchFolder(spark))
    replay_rows(Dataset(spark, folder)[HOUSE.table], "updatedate", upserter)
    return upserter.current.read().select(
        "objectid", "id_", "updatedate", "housenum", "housetype", "addnum1", "addnum2"
    )


def stream_match_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Match a stream of requests and return the stored results."""
    data = Dataset(spark, folder)
    matcher = RequestMatcher(
        ScratchFolder(spark), _build_and_save_index(data, matching_index)
    )
    replay_rows(data.requests, "received_at", matcher)
    matches = matcher.answers.read()
    return matches.select(
        "request_id", "matched", "objectid", "fulladdress", "record_json", "rank"
    )


def stream_search_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly counts of total, empty, zero-hit and late requests in a stream."""
    data = Dataset(spark, folder)
    monitor = MissMonitor(
        ScratchFolder(spark), _build_and_save_index(data, counting_index)
    )
    replay_rows(data.requests, "received_at", monitor)
    return monitor.hours.read()
