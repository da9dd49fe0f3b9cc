"""Incrementally update the search tables from streams of hierarchy rows and places."""

from collections import ChainMap

from pyspark.sql import DataFrame

from adresar.functions.terms import Analyzer
from adresar.operators import Register
from adresar.operators.joins import union_by_name
from adresar.operators.labels import find_relabelled_places
from adresar.operators.paths import get_path_element_ids, find_descendants
from adresar.operators.search_rows import build_address_parts, derive_search_rows
from adresar.operators.versions import is_current
from adresar.plans.search_tables import SearchTables
from adresar.schema import HIERARCHY, OBJECT
from adresar.sources.scratch import materialize
from adresar.sources.table import BatchId, Table
from adresar.streaming.batches import MicroBatchJob, Stopped


class SearchAppender(MicroBatchJob):
    """Appends one search row per incoming hierarchy row to the search tables and postings.

    Names come from a snapshot of the register taken when the appender is created.
    """

    def __init__(self, search: SearchTables, register: Register, analyzer: Analyzer):
        if search.partitioned.version() and analyzer != search.analyzer:
            raise ValueError(
                "the search table was built with other stop words or token rules"
            )
        self._search = search
        self._rules = analyzer.settings()
        self._parts = build_address_parts(register, analyzer)
        self._stop_requested = False

    def request_stop(self) -> None:
        """Stop with `Stopped` after the next write. A restart completes that batch."""
        self._stop_requested = True

    def process(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Build and append the search rows for a micro-batch of hierarchy rows."""
        parts_df = get_path_element_ids(batch_df).prune(self._parts)
        for table, table_df in self._search.shares(
            derive_search_rows(batch_df, parts_df)
        ):
            table.append(
                table_df,
                batch_id,
                analyzer=self._rules,
                stamp=f"{batch_id.writer}-{batch_id.number}",
            )
            if self._stop_requested:
                self._stop_requested = False
                raise Stopped(f"within batch {batch_id.number}")


class SearchRepairer(MicroBatchJob):
    """Appends incoming place versions to `places` and refreshes the affected addresses."""

    def __init__(self, search: SearchTables, register: Register, places: Table):
        self._search = search
        self._register = register
        self._places = places

    def register(self) -> Register:
        """Return the register with the places ingested so far."""
        return ChainMap({OBJECT.table: self._places.read()}, self._register)

    def process(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Ingest a micro-batch of address objects and refresh the affected search rows."""
        before_df = self._places.read()
        after_df = union_by_name([before_df, batch_df])
        changed_df = find_relabelled_places(
            self._register, before_df, after_df, batch_df.filter(is_current())
        )
        affected_df = find_descendants(
            self._register[HIERARCHY], materialize(changed_df)
        )
        self._search.refresh(
            ChainMap({OBJECT.table: after_df}, self._register), materialize(affected_df)
        )
        # Append places last so that a retried batch detects the same changes.
        self._places.append(batch_df, batch_id)
