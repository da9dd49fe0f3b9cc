"""Test that jobs restarted after failing between writes match an uninterrupted run."""

from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from adresar.functions.values import join_with_commas
from adresar.operators.search_rows import SEARCH_COLUMNS, build_search_rows
from adresar.plans import resumable
from adresar.plans.search_tables import SearchTables
from adresar.plans.warehouse import Warehouse
from adresar.schema import DICTIONARY_TABLES, REGISTER_TABLES
from adresar.search.index import counting_index
from adresar.sources.dataset import SCHEMAS, Dataset
from adresar.sources.dump_files import list_routed_files
from adresar.sources.scratch import ScratchFolder
from adresar.sources.table import Table
from adresar.streaming.houses import CurrentHouseUpserter
from adresar.streaming.requests import MissMonitor
from adresar.streaming.search_rows import SearchAppender
from tests.brute import dump, expected, register
from tests.brute.search import Searcher
from tests.brute.text import commas
from tests.made_up import make_row
from tests.support import assert_same_rows, read_tables


@contextmanager
def outage(table, after_the_write=False):
    """Inject a failure just before or after a write to the table, and expect the block to raise."""
    original_write = Table._write

    def write_with_failure(self, *args, **kwargs):
        is_target_table = self.location.uri == table.location.uri
        if after_the_write or not is_target_table:
            original_write(self, *args, **kwargs)
        if is_target_table:
            raise OSError("made-up outage")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_write", write_with_failure)
        with pytest.raises((OSError, StreamingQueryException), match="made-up outage"):
            yield


def run_with_injected_failure(spark, folder, source, job, failure):
    reader = spark.readStream.schema(SCHEMAS[source])
    stream_df = reader.parquet(folder, pathGlobFilter=f"{source}.*")
    checkpoint = ScratchFolder(spark)
    with failure:
        job.start(stream_df, checkpoint.uri).awaitTermination()
    job.start(stream_df, checkpoint.uri).awaitTermination()


def assert_postings_match(search_tables, rows):
    expected_postings = [
        row | {"lexeme": lexeme, "positions": commas(positions)}
        for row in rows
        for lexeme, positions in row["vector"].items()
    ]
    assert_same_rows(
        search_tables.postings.read().withColumn(
            "positions", join_with_commas("positions")
        ),
        expected_postings,
    )
    assert search_tables.postings.notes() == search_tables.partitioned.notes()


@pytest.fixture(scope="module")
def data(spark, unruly):
    return Dataset(spark, unruly)


@pytest.fixture(scope="module")
def files(spark, data):
    return list_routed_files(spark, data.delivery_folders())


def test_import_resumes_after_mid_batch_failure(spark, unruly, files):
    warehouse = Warehouse.temporary(spark)
    with outage(warehouse.table("houses")):
        resumable.import_files(warehouse, files, files_per_batch=12)
    assert (
        not warehouse["rooms"].isEmpty()
        and resumable.build_import_report(warehouse).isEmpty()
    )

    assert resumable.import_files(warehouse, files) == 2
    assert resumable.import_files(warehouse, files) == 0
    assert_same_rows(
        resumable.build_import_report(warehouse),
        dump.resume_import(read_tables(unruly)),
    )


def test_stream_recovers_from_failure_between_search_table_writes(spark, unruly, data):
    search_tables = SearchTables(Warehouse.temporary(spark), indexed=True)
    appender = SearchAppender(search_tables, data, data.analyzer)
    run_with_injected_failure(
        spark, unruly, "adm_hierarchy", appender, outage(search_tables.flat)
    )

    expected_rows = register.search_rows(read_tables(unruly))
    assert_same_rows(
        search_tables.partitioned.read().select(*SEARCH_COLUMNS), expected_rows
    )
    assert_same_rows(search_tables.flat.read().select(*SEARCH_COLUMNS), expected_rows)
    assert_postings_match(search_tables, expected_rows)
    quarantined_df = search_tables.quarantine.read().select(
        "id_", "objectid", "reasons"
    )
    assert_same_rows(quarantined_df, register.quarantined_rows(read_tables(unruly)))


@pytest.mark.parametrize("after_the_write", [False, True])
def test_house_stream_recovers_from_upsert_failure(spark, unruly, after_the_write):
    upserter = CurrentHouseUpserter(ScratchFolder(spark))
    run_with_injected_failure(
        spark, unruly, "houses", upserter, outage(upserter.current, after_the_write)
    )
    assert_same_rows(
        upserter.current.read(), expected.current_houses(read_tables(unruly))
    )


def test_replayed_request_batch_is_not_double_counted(spark, unruly, data):
    index = counting_index(build_search_rows(data, data.analyzer), data.analyzer)
    monitor = MissMonitor(ScratchFolder(spark), index)
    failure = outage(monitor.hours, after_the_write=True)
    run_with_injected_failure(spark, unruly, "address_requests", monitor, failure)
    assert_same_rows(
        monitor.hours.read(), Searcher(read_tables(unruly)).stream_search_misses()
    )
