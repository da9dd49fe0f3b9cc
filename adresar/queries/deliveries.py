"""Inspect and profile XML deliveries before loading them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, octet_length, size, transform

from adresar.operators.upserts import find_changed_entities
from adresar.operators.validation import attribute_profile
from adresar.plans.loading import Delivery, quarantine
from adresar.plans.warehouse import Warehouse
from adresar.schema import ENTITY_TABLES
from adresar.sources import dump_files
from adresar.sources.dataset import Dataset
from adresar.sources.dump_records import (
    FILE_KEY,
    format_attributes,
    group_children_by_tag,
    limit_records_per_file,
    read_records,
)


def _read_dump_records(spark: SparkSession, folder: str, limit: int = -1) -> DataFrame:
    files = dump_files.list_routed_files(
        spark, Dataset(spark, folder).delivery_folders()
    )
    return read_records(files, limit=limit)


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List every file in the delivery folders with the target table inferred from its name."""
    dataset = Dataset(spark, folder)
    routed_files = dump_files.route_files(
        dump_files.list_files(spark, dataset.delivery_folders(tables=None))
    )
    delivery_roots = dataset["dump_files"].select("file_path", "root_dir")
    manifest = routed_files.drop("root_dir").join(delivery_roots, "file_path")
    return manifest.select(*FILE_KEY, "root_dir", "record_tag", "size_bytes")


def latest_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report the latest file per delivery and table, and the bytes skipped by importing only it."""
    files = Dataset(spark, folder)["dump_files"]
    file_sizes = files.select(
        "file_path", "root_dir", octet_length("content").alias("size_bytes")
    )
    latest = dump_files.select_latest_files(dump_files.route_files(file_sizes))
    return latest.select(
        "root_dir", "table_name", "file_path", "file_count", "skipped_bytes"
    )


def xml_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records of all well-formed files, with column names and raw values."""
    return _read_dump_records(spark, folder).select(
        *FILE_KEY,
        size("fields").alias("field_count"),
        format_attributes("fields").alias("fields"),
    )


def xml_children(
    spark: SparkSession, folder: str, exclude_tags: Sequence[str] = ()
) -> DataFrame:
    """Return the attributes of each record's nested elements, grouped by tag."""
    formatted_children = transform(
        "children", lambda child: format_attributes(child.attributes)
    )
    return group_children_by_tag(
        _read_dump_records(spark, folder), exclude_tags
    ).select(
        *FILE_KEY,
        col("fields")["id_"].alias("record_id"),
        "child_tag",
        size("children").alias("child_count"),
        array_join(formatted_children, ";").alias("children"),
    )


def dump_preview(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    """Return the first `limit` records of each file, or all records if `limit` is -1."""
    return limit_records_per_file(
        _read_dump_records(spark, folder, limit), limit
    ).select(
        *FILE_KEY,
        col("record_no").cast("int"),
        col("fields")["id_"].alias("record_id"),
        col("fields")["updatedate"].alias("updatedate"),
        format_attributes("fields").alias("fields"),
    )


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Validate all deliveries and return the quarantined records with all rejection reasons."""
    warehouse = Warehouse.temporary(spark)
    quarantine(
        warehouse, Delivery.read(spark, Dataset(spark, folder).delivery_folders())
    )
    return warehouse.table("dump_quarantine").read().drop("fields")


def dump_attribute_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the attributes present in the deliveries against the declared schemas."""
    return attribute_profile(_read_dump_records(spark, folder))


def dump_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the entities that merging the deliveries would add, retire or rename."""
    dataset = Dataset(spark, folder)
    delivery = Delivery.read(
        spark, dataset.delivery_folders(ENTITY_TABLES), ENTITY_TABLES
    )
    return find_changed_entities(dataset, delivery)
