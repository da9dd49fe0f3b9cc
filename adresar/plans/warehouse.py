"""Storage for all tables of a register under a single root folder."""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from adresar import schema
from adresar.functions.values import normalize_region_code
from adresar.operators import Register
from adresar.operators.joins import union_by_name
from adresar.schema import HIERARCHY
from adresar.session import run_concurrently, configure_session
from adresar.sources.location import Location
from adresar.sources.scratch import ScratchFolder
from adresar.sources.table import Table

_ROW_KEY_DDL = "id_ bigint, objectid bigint, regioncode string"
_SEARCH_ROW_DDL = f"""
    {_ROW_KEY_DDL}, fulladdress string, geocoder_text string, fts string, record_json string,
    isactive boolean, terms array<string>
"""
_FILE_KEY_DDL = "file_path string, table_name string"

# Register tables track each row's source file in `file_path`.
_SCHEMAS = {
    table: f"{schema.ddl(table)}, file_path string" for table in schema.IMPORTED_TABLES
} | {
    "search": _SEARCH_ROW_DDL,
    "search_flat": _SEARCH_ROW_DDL,
    "postings": f"lexeme string, {_ROW_KEY_DDL}, positions array<int>",
    "search_quarantine": f"{_SEARCH_ROW_DDL}, reasons string",
    "hierarchy_quarantine": f"{schema.ddl(HIERARCHY)}, file_path string, reasons string",
    "dump_quarantine": f"{_FILE_KEY_DDL}, record_id string, reasons string, fields map<string, string>",
    "import_plan": f"{_FILE_KEY_DDL}, location string, record_tag string, size_bytes bigint",
    "import_log": f"{_FILE_KEY_DDL}, status string",
    "stale_things": "objectid bigint, relabelled boolean",
}
_TABLE_KEYS = dict.fromkeys([*schema.ENTITY_TABLES, HIERARCHY], "id_") | dict.fromkeys(
    ["search", "search_flat", "search_quarantine", "postings"], "objectid"
)
# The secondary sort columns split a frequent lexeme's posting list across multiple files.
_SORT_COLUMNS = {"postings": ("lexeme", "regioncode", "objectid")}


class Warehouse(Mapping[str, DataFrame]):
    """A mapping of register table names to DataFrames, with derived tables available via `table`.

    The search table is partitioned by region. So is the hierarchy, unless `flat_hierarchy` is set
    to allow rows with unvalidated region codes.
    """

    def __init__(self, spark: SparkSession, folder: str, flat_hierarchy: bool = False):
        self.spark = configure_session(spark)
        self.location = Location(spark, folder)
        self._by_region = {"search"} if flat_hierarchy else {"search", HIERARCHY}
        self._tables: dict[str, Table] = {}

    @classmethod
    def temporary(
        cls, spark: SparkSession, flat_hierarchy: bool = False
    ) -> "Warehouse":
        """Create an empty warehouse that exists for the lifetime of the application."""
        return cls(spark, ScratchFolder(spark).uri, flat_hierarchy)

    def table(self, name: str) -> Table:
        """Return the named table for reading or writing."""
        if name not in self._tables:
            partition_by = "regioncode" if name in self._by_region else None
            layout = partition_by, _TABLE_KEYS.get(name), _SORT_COLUMNS.get(name, ())
            self._tables[name] = Table(self.location / name, _SCHEMAS[name], *layout)
        return self._tables[name]

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name).read().selectExpr(*schema.columns(name))

    def __iter__(self) -> Iterator[str]:
        return iter(schema.IMPORTED_TABLES)

    def __len__(self) -> int:
        return len(schema.IMPORTED_TABLES)

    def records(self) -> DataFrame:
        """Union all imported tables, including `table_name` and `file_path` for auditing."""
        tables = (
            self.table(name).read().withColumn("table_name", lit(name)) for name in self
        )
        # Drop `level` because it is numeric in one table and a string in another.
        return union_by_name(df.drop("level") for df in tables)

    def take_over(self, register: Register, table_names: Sequence[str]) -> None:
        """Overwrite the given tables with data from an external register.

        If the hierarchy is partitioned, rows without a valid region code are written to
        `hierarchy_quarantine` instead.
        """
        outputs = {name: register[name] for name in table_names}
        if HIERARCHY in outputs and HIERARCHY in self._by_region:
            hierarchy = outputs[HIERARCHY]
            region = normalize_region_code("regioncode")
            outputs[HIERARCHY] = hierarchy.filter(region.isNotNull()).withColumn(
                "regioncode", region
            )
            outputs["hierarchy_quarantine"] = hierarchy.filter(
                region.isNull()
            ).withColumn("reasons", lit("regioncode:region"))
        writes = (
            partial(self.table(name).overwrite, df) for name, df in outputs.items()
        )
        run_concurrently(self.spark, *writes)
