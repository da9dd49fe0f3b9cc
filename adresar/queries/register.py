"""Address register queries: current entities, labels, addresses, placements and history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from adresar.functions.values import join_with_commas
from adresar.operators import history, labels, municipal, paths, placements, versions
from adresar.operators.audits import count_entities_by_text
from adresar.operators.joins import KeySet
from adresar.operators.search_rows import build_search_rows, with_search_text
from adresar.schema import HIERARCHY
from adresar.sources.dataset import Dataset
from adresar.sources.exports import read_csv_by_region, write_csv_by_region
from adresar.sources.scratch import ScratchFolder


def all_records(spark: SparkSession, folder: str) -> DataFrame:
    """Union the dictionary and entity tables on their shared column groups."""
    return versions.union_all_records(Dataset(spark, folder))


def object_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return all stored versions of caller-confirmed entities, across all entity kinds."""
    data = Dataset(spark, folder)
    confirmed_ids = data["address_requests"].select(
        col("chosen_objectid").alias("objectid")
    )
    versions_df = versions.get_entity_versions(data, confirmed_ids).withColumn(
        "is_current", versions.is_current()
    )
    return versions_df.select(
        "objectid", "kind", "id_", "objectguid", "name", "updatedate", "is_current"
    )


def current_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return one current row per entity, with the number of rows flagged as current."""
    return versions.get_current_versions(Dataset(spark, folder)).selectExpr(
        "kind",
        "objectid",
        "id_",
        "objectguid",
        "updatedate",
        "name",
        "row_count AS current_rows",
    )


def entity_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each current entity's label (type and name), e.g. "улица Мира"."""
    return labels.get_entity_labels(Dataset(spark, folder))


def node_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Build a lookup from objectid to label, name and geocoder name for all four entity kinds."""
    return labels.build_node_labels(Dataset(spark, folder))


def resolved_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Explode hierarchy paths into one row per step, with that ancestor's label and names."""
    return paths.explode_path_steps(Dataset(spark, folder))


def full_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the formatted address of every hierarchy row that has a path."""
    data = Dataset(spark, folder)
    addresses = paths.with_full_address(data[HIERARCHY], labels.build_node_labels(data))
    return addresses.select("id_", "objectid", "fulladdress", "label_count")


def geocoder_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the short address text for an external geocoder, per hierarchy row with a path."""
    data = Dataset(spark, folder)
    texts = paths.with_geocoder_text(data[HIERARCHY], data)
    return texts.select("id_", "objectid", "geocoder_text")


def current_placements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest active hierarchy row for each entity."""
    latest_placements = placements.get_latest_placements(
        Dataset(spark, folder)[HIERARCHY]
    )
    return latest_placements.withColumn(
        "path_ids", join_with_commas("path")
    ).selectExpr(
        "objectid",
        "id_",
        "parentobjid",
        "regioncode",
        "path_ids",
        "row_count AS active_rows",
    )


def address_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Split every current address into administrative levels, from region to room."""
    return placements.build_address_levels(Dataset(spark, folder))


def lookup_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the address, geocoder text and terms of each caller-confirmed entity on demand."""
    data = Dataset(spark, folder)
    confirmed_ids = KeySet(
        data["address_requests"].selectExpr("chosen_objectid AS objectid").dropna()
    )
    latest_placements = placements.get_latest_placements(
        confirmed_ids.among(data[HIERARCHY])
    ).select("objectid", "path")
    addresses = with_search_text(
        latest_placements.join(confirmed_ids.distinct, "objectid", "right"),
        data,
        data.analyzer,
    )
    path_ids = join_with_commas("path").alias("path_ids")
    return addresses.select("objectid", path_ids, "fulladdress", "geocoder_text", "fts")


def municipal_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Return current addresses by administrative level, with their municipal district and town."""
    return municipal.build_municipal_levels(Dataset(spark, folder))


def division_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Build a crosswalk of administrative and municipal districts, weighted by house count."""
    return municipal.build_division_crosswalk(Dataset(spark, folder))


def geocoder_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export distinct geocoder texts as CSV partitioned by region, and read the files back."""
    rows = build_search_rows(Dataset(spark, folder))
    texts = count_entities_by_text(rows, "geocoder_text").drop("max_objectid")
    output_uri = (ScratchFolder(spark) / "geocoder").uri
    write_csv_by_region(texts, output_uri)
    return read_csv_by_region(spark, output_uri, texts.schema)


def subtree_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count descendant address objects, houses, apartments and rooms for each address object."""
    return placements.count_subtree_entities(Dataset(spark, folder))


def region_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize hierarchy size and freshness by region and entity kind, with subtotals."""
    return placements.summarize_regions(Dataset(spark, folder))


def addresses_as_of(
    spark: SparkSession, folder: str, as_of_date: date = date(2018, 1, 1)
) -> DataFrame:
    """Return a point-in-time snapshot of all addresses on the given date."""
    return history.get_addresses_as_of(Dataset(spark, folder), as_of_date)


def address_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each entity's addresses with their validity periods."""
    return history.build_address_history(Dataset(spark, folder))


def rename_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every address object rename, with the number of affected addresses."""
    return history.build_rename_history(Dataset(spark, folder))
