"""List the files in a delivery and route each one to its target table."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    explode,
    inline_outer,
    lit,
    raise_error,
    struct,
    substring_index,
    when,
)

from adresar.sources import file_tasks
from adresar.sources.location import Location
from adresar.sources.scratch import ScratchFolder, materialize

Routes = Sequence[tuple[str, str, str]]

IGNORED = "ignored"

# The register's file naming convention, as (path pattern, target table, record tag).
# The digit keeps AS_ADDR_OBJ_TYPES_* and AS_HOUSES_PARAMS_* out of the entity tables.
ROUTES = (
    ("AS_ADDR_OBJ_TYPES_[0-9]", "object_types", "ADDRESSOBJECTTYPE"),
    ("AS_HOUSE_TYPES_[0-9]", "house_types", "HOUSETYPE"),
    ("AS_APARTMENT_TYPES_[0-9]", "apartment_types", "APARTMENTTYPE"),
    ("AS_ROOM_TYPES_[0-9]", "room_types", "ROOMTYPE"),
    ("AS_PARAM_TYPES_[0-9]", "param_types", "PARAMTYPE"),
    ("AS_ADDR_OBJ_[0-9]", "address_objects", "OBJECT"),
    ("AS_HOUSES_[0-9]", "houses", "HOUSE"),
    ("AS_APARTMENTS_[0-9]", "apartments", "APARTMENT"),
    ("AS_ROOMS_[0-9]", "rooms", "ROOM"),
    ("AS_ADM_HIERARCHY", "adm_hierarchy", "ITEM"),
)
# Imports skip the municipal hierarchy; it is read only for the report that needs it.
MUNICIPAL_ROUTE = ("AS_MUN_HIERARCHY", "mun_hierarchy", "ITEM")


def list_files(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Recursively list delivery files as (location, root_dir, file_path, size_bytes).

    `root_dir` is the delivery folder's name and the first component of `file_path`. Listing runs
    on the executors, distributed by subfolder.
    """
    root_uris = sorted({Location(spark, folder).uri for folder in folders})
    if len({uri.rpartition("/")[2] for uri in root_uris}) < len(root_uris):
        raise ValueError(f"delivery folders need different names: {root_uris}")
    basename = substring_index("location", "/", -1)
    entries = (
        spark.range(0, 1, numPartitions=1)
        .select(explode(lit(root_uris).cast("array<string>")).alias("location"))
        .withColumns(
            {
                "root_dir": basename,
                "file_path": basename,
                "size_bytes": lit(None).cast("long"),
            }
        )
    )
    schema = "location string, root_dir string, file_path string, size_bytes bigint"
    return (
        entries.mapInArrow(partial(file_tasks.list_entries, recursive=False), schema)
        .repartition(spark.sparkContext.defaultParallelism, "location")
        .mapInArrow(partial(file_tasks.list_entries, recursive=True), schema)
        .filter("size_bytes IS NOT NULL")
    )


def route_files(files: DataFrame, routes: Routes = ROUTES) -> DataFrame:
    """Return one row per file and matching route, adding `table_name` and `record_tag`.

    A file that matches no route gets a single row with the table name "ignored".
    """
    route_matches = [
        when(
            col("file_path").rlike(pattern),
            struct(lit(table).alias("table_name"), lit(tag).alias("record_tag")),
        )
        for pattern, table, tag in routes
    ]
    routed_files = files.select("*", inline_outer(array_compact(array(*route_matches))))
    return routed_files.fillna({"table_name": IGNORED})


def list_routed_files(
    spark: SparkSession, folders: Sequence[str], routes: Routes = ROUTES
) -> DataFrame:
    """List the delivery files that match a route, materialized to keep the listing stable."""
    routed_files = route_files(list_files(spark, folders), routes)
    return materialize(routed_files.filter(col("table_name") != IGNORED))


def select_latest_files(files: DataFrame) -> DataFrame:
    """Select the routed file whose path sorts last for each delivery and table.

    `file_count` is the number of candidates; `skipped_bytes` is the size of those not selected.
    """
    group_keys = ["root_dir", "table_name"]
    other_columns = [
        name for name in files.columns if name not in (*group_keys, "file_path")
    ]
    return (
        files.filter(col("table_name") != IGNORED)
        .groupBy(*group_keys)
        .agg(
            F.max(struct("file_path", *other_columns)).alias("last"),
            count("*").alias("file_count"),
            F.sum("size_bytes").alias("all_bytes"),
        )
        .selectExpr(
            *group_keys,
            "last.*",
            "file_count",
            "all_bytes - last.size_bytes AS skipped_bytes",
        )
    )


def unpack_archive(archive: DataFrame, output_dir: Location) -> None:
    """Write (file_path, content) rows as files under `output_dir` on the scratch file system."""
    staging_dir = ScratchFolder(archive.sparkSession)
    traversal_error = raise_error(
        concat(lit("path leaves its delivery folder: "), "file_path")
    )
    location = when(
        col("file_path").rlike(r"(^|/)\.\.(/|\z)"), traversal_error
    ).otherwise(concat(lit(f"{output_dir.uri}/"), "file_path"))
    files = archive.select(location.alias("location"), col("content").cast("binary"))
    write_result = files.mapInArrow(
        partial(file_tasks.write_files, drafts=staging_dir.uri), "none int"
    )
    write_result.write.format("noop").mode("append").save()
