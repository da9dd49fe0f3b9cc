"""Build, refresh and query a warehouse's search tables."""

from collections.abc import Iterable
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame

from adresar.functions.terms import Analyzer
from adresar.operators import Register
from adresar.operators.joins import KeySet
from adresar.operators.search_rows import (
    filter_accepted,
    build_address_parts,
    derive_search_rows,
    build_address_parts_for_paths,
    filter_rejected,
)
from adresar.plans.warehouse import Warehouse
from adresar.schema import HIERARCHY
from adresar.search.index import SETTINGS_FILE, SavedIndex, matching_index
from adresar.search.single import TextSearch, postings
from adresar.session import run_concurrently
from adresar.sources.scratch import materialize_compact
from adresar.sources.table import Table

Regions = Iterable[str | int] | None

_SOURCE_COLUMNS = ["id_", "objectid", "regioncode", "isactive", "updatedate", "path"]


class SearchTables:
    """The region-partitioned search table, its quarantine and, if `flat`, an unpartitioned copy.

    The inverted index `postings` is updated on every write if `indexed` is set or it already
    exists. Analyzer settings are stored with the rows so that queries and indexing use the same
    rules. Each write also records a `stamp` in the table metadata. If an interrupted job leaves the
    search table and the postings with different stamps, searches fall back to a table scan.
    """

    def __init__(self, warehouse: Warehouse, flat: bool = True, indexed: bool = False):
        self.spark = warehouse.spark
        self.partitioned = warehouse.table("search")
        self.flat = warehouse.table("search_flat") if flat else None
        self.quarantine = warehouse.table("search_quarantine")
        self.postings = warehouse.table("postings")
        self._indexed = indexed
        self._match_indexes = warehouse.location / "match_index"

    @property
    def analyzer(self) -> Analyzer:
        """The analyzer used to build the stored rows."""
        if not self.partitioned.version():
            raise LookupError(
                f"no search table has been built at {self.partitioned.location.uri}"
            )
        return Analyzer.from_settings(self.partitioned.notes()["analyzer"])

    def shares(self, search_rows: DataFrame) -> list[tuple[Table, DataFrame]]:
        """Materialize the search rows once and pair each target table with the rows to write."""
        search_rows = materialize_compact(search_rows)
        outputs = [
            (table, filter_accepted(search_rows))
            for table in (self.partitioned, self.flat)
            if table
        ]
        if self._indexed or self.postings.version():
            outputs.append((self.postings, postings(filter_accepted(search_rows))))
        return [*outputs, (self.quarantine, filter_rejected(search_rows))]

    def rebuild(self, register: Register, analyzer: Analyzer) -> None:
        """Overwrite the search tables with rows derived from `register`."""
        outputs = self.shares(
            derive_search_rows(
                register[HIERARCHY], build_address_parts(register, analyzer)
            )
        )
        metadata = {"analyzer": analyzer.settings(), "stamp": uuid4().hex}
        writes = (partial(table.overwrite, df, **metadata) for table, df in outputs)
        run_concurrently(self.spark, *writes)

    def refresh(self, register: Register, objectids: DataFrame) -> None:
        """Recompute and replace the search rows and postings for the given objectids only.

        The result depends only on the register, so a refresh is idempotent.
        """
        stale_ids = KeySet(objectids.select("objectid"))
        if stale_ids.is_empty():
            return
        hierarchy = materialize_compact(
            stale_ids.among(register[HIERARCHY].select(*_SOURCE_COLUMNS))
        )
        outputs = self.shares(
            derive_search_rows(
                hierarchy,
                build_address_parts_for_paths(hierarchy, register, self.analyzer),
            )
        )
        metadata = self.partitioned.notes() | {"stamp": uuid4().hex}
        writes = (
            partial(table.replace_keys, stale_ids.rows, df, **metadata)
            for table, df in outputs
        )
        run_concurrently(self.spark, *writes)

    def build_postings(self) -> None:
        """Build the inverted index from the stored rows. Subsequent writes keep it in sync."""
        self.postings.overwrite(
            postings(self.partitioned.read()), **self.partitioned.notes()
        )

    def matching_index(self) -> SavedIndex:
        """Load or build the batch matching index, which is saved once per search table version."""
        version = f"{self.partitioned.version():012}"
        if settings_file := self._match_indexes.last_match(
            f"{version}-*/{SETTINGS_FILE}"
        ):
            return SavedIndex(settings_file / "..")
        index = matching_index(self.partitioned.read(), self.analyzer)
        return index.save(self._match_indexes / f"{version}-{uuid4().hex}")

    def _prepare(self, query: str, regions: Regions) -> tuple[TextSearch, DataFrame]:
        search = TextSearch(self.spark, query, self.analyzer, regions)
        index_in_sync = self.postings.notes() == self.partitioned.notes()
        index = self.postings.read() if index_in_sync else None
        return search, search.candidates(self.partitioned.read(), index)

    def find(self, query: str, regions: Regions = None) -> DataFrame:
        """Return all search rows matching `query`, which supports `or`, -word and "a phrase".

        If `regions` is given, only the valid region codes in it are searched.
        """
        search, candidates = self._prepare(query, regions)
        return search.hits(candidates)

    def search(
        self, query: str, limit: int | None = None, regions: Regions = None
    ) -> DataFrame:
        """Return the `find` results by relevance with `rank` and `place`, up to `limit` if set."""
        search, candidates = self._prepare(query, regions)
        return search.ranked(candidates, limit)

    def search_by_density(
        self, query: str, limit: int | None = None, regions: Regions = None
    ) -> DataFrame:
        """Like `search`, but rank by the cover-density `distance` of database ranking indexes."""
        search, candidates = self._prepare(query, regions)
        return search.by_density(candidates, limit)
