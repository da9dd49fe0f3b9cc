"""A Parquet dataset containing a register and its deliveries, requests and stop words."""

from collections.abc import Collection, Iterator, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from adresar import schema
from adresar.functions.terms import Analyzer
from adresar.session import configure_session
from adresar.sources.dump_files import ROUTES, unpack_archive
from adresar.sources.scratch import ScratchFolder
from adresar.sources.word_lists import build_analyzer

SCHEMAS = {table: schema.ddl(table) for table in schema.REGISTER_TABLES} | {
    schema.MUNICIPAL_UNITS: schema.ddl(schema.OBJECT.table),
    schema.MUNICIPAL_TYPES: schema.ddl(schema.OBJECT.dictionary),
    schema.MUNICIPAL_HIERARCHY: (
        "id_ bigint, objectid bigint, updatedate date, startdate date, enddate date, "
        "isactive boolean, path array<bigint>"
    ),
    "dump_files": "file_path string, root_dir string, modified_at timestamp, content string",
    "stop_words": "line string, list_name string, line_no int",
    "address_requests": (
        "request_id bigint, request_text string, regioncode string, "
        "requested_at timestamp, received_at timestamp, chosen_objectid bigint"
    ),
}


class Dataset(Mapping[str, DataFrame]):
    """Maps table names to `<folder>/<name>.parquet`, read with the declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure_session(spark)
        self.folder = folder

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(
            f"{self.folder}/{table}.parquet"
        )

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    @cached_property
    def analyzer(self) -> Analyzer:
        """The standard analyzer, configured with this dataset's stop words."""
        return build_analyzer(self["stop_words"])

    @cached_property
    def requests(self) -> DataFrame:
        """The address requests, repartitioned if there are fewer input files than cores."""
        requests = self["address_requests"]
        parallelism = self.spark.sparkContext.defaultParallelism
        needs_repartition = len(requests.inputFiles()) < parallelism
        return (
            requests.repartition(parallelism, "request_id")
            if needs_repartition
            else requests
        )

    def delivery_folders(
        self, tables: Collection[str] | None = schema.IMPORTED_TABLES
    ) -> list[str]:
        """Unpack the archived files for `tables` (all if None) and return the delivery URIs."""
        archive = self["dump_files"]
        output_dir = ScratchFolder(self.spark)
        if tables is not None:
            patterns = "|".join(
                pattern for pattern, table, _ in ROUTES if table in tables
            )
            archive = archive.filter(col("file_path").rlike(patterns))
        unpack_archive(archive, output_dir)
        return [f"{output_dir.uri}/{name}" for name in output_dir.names()]
