"""Data quality checks on the stored register: duplicates, gaps, broken links and similar names."""

from pyspark.sql import DataFrame, SparkSession

from adresar.operators import audits, duplicates, placements, similarity, versions
from adresar.operators.search_rows import build_search_rows
from adresar.schema import HIERARCHY, OBJECT
from adresar.sources.dataset import Dataset


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find version ids that occur more than once in a table, as exact duplicates or conflicts."""
    return audits.find_duplicate_keys(Dataset(spark, folder))


def ambiguous_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Find full addresses shared by multiple entities, which a search cannot distinguish."""
    search_rows = build_search_rows(Dataset(spark, folder))
    return audits.count_entities_by_text(search_rows, "fulladdress").filter(
        "object_count > 1"
    )


def unresolved_path_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find path ids silently omitted from addresses, with the reason and affected row counts."""
    return audits.find_unresolved_path_ids(Dataset(spark, folder))


def unplaced_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Find current entities that have no usable hierarchy row."""
    return audits.find_unplaced_entities(Dataset(spark, folder))


def hierarchy_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Find hierarchy rows whose path, parent pointer and region code are inconsistent."""
    return audits.find_hierarchy_faults(Dataset(spark, folder)[HIERARCHY])


def version_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Find errors in the version links and validity periods of entity and hierarchy rows."""
    return audits.find_version_faults(Dataset(spark, folder))


def paths_from_parents(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild paths from parent pointers to backfill missing paths and validate existing ones."""
    return placements.rebuild_paths_from_parents(Dataset(spark, folder)[HIERARCHY])


def version_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each entity version back to the first version in its chain."""
    return versions.trace_version_chains(Dataset(spark, folder))


def duplicate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Find clusters of duplicate places registered under different ids."""
    return duplicates.find_duplicate_clusters(Dataset(spark, folder))


def similar_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find spelling variants among all current place names."""
    return similarity.find_similar_names(Dataset(spark, folder)[OBJECT.table])
