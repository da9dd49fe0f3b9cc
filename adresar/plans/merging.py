"""Merge a delivery into a warehouse and incrementally refresh the search tables.

A merge logs the affected entities in `stale_things` before modifying them, and a refresh clears
that table only on completion. Both can be safely rerun after an interruption.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, to_json, when

from adresar import schema
from adresar.functions.values import hash_text
from adresar.operators.joins import KeySet, BloomFilter, union_by_name
from adresar.operators.labels import find_relabelled_places
from adresar.operators.paths import find_descendants
from adresar.operators.upserts import compute_merge_changes
from adresar.operators.versions import is_current
from adresar.plans.loading import Delivery, quarantine
from adresar.plans.search_tables import SearchTables
from adresar.plans.warehouse import Warehouse
from adresar.schema import HIERARCHY, OBJECT
from adresar.session import run_concurrently
from adresar.sources.scratch import materialize

MERGED_TABLES = (*schema.ENTITY_TABLES, HIERARCHY)


class _TableMergePlan:
    """The merge changes for one table, computed but not yet applied."""

    def __init__(self, warehouse: Warehouse, delivery: Delivery, name: str):
        self.table = warehouse.table(name)
        stored = self.table.read()
        delivered = delivery[name]
        has_id = isnotnull("id_")
        candidates = stored
        if self.table.notes().get("unique_ids"):
            # The table is already deduplicated, so only rows with delivered ids need to be read.
            candidates = materialize(KeySet(delivered.select("id_")).among(stored))
        self.changes = materialize(
            compute_merge_changes(
                candidates.filter(has_id),
                delivered.filter(has_id),
                schema.columns(name),
            )
        )
        # Also delete stored rows with a null id, since no later delivery could update them.
        self.replaced_ids = KeySet(
            union_by_name([self.changes, candidates.filter(~has_id)]).select("id_")
        )
        affected = union_by_name([self.changes, self.replaced_ids.among(candidates)])
        if name != HIERARCHY:
            affected = affected.filter(is_current())
        if name == OBJECT.table:
            # A place can have many descendants, so avoid refreshing them if its label is unchanged.
            merged = union_by_name(
                [stored.join(self.replaced_ids.rows, "id_", "left_anti"), self.changes]
            )
            affected = find_relabelled_places(warehouse, stored, merged, affected)
        self.stale_things = affected.select(
            "objectid", lit(name != HIERARCHY).alias("relabelled")
        )

    def apply(self) -> None:
        if not self.replaced_ids.is_empty():
            self.table.replace_keys(
                self.replaced_ids.rows, self.changes, unique_ids=True
            )


def _quarantine_rows_without_id(warehouse: Warehouse, delivery: Delivery) -> None:
    quarantine_table = warehouse.table("hierarchy_quarantine")
    combined = union_by_name([warehouse.table(HIERARCHY).read(), delivery[HIERARCHY]])
    null_id_rows = combined.filter("id_ IS NULL").withColumn(
        "reasons", lit("id_:missing")
    )
    quarantine_table.append(null_id_rows.exceptAll(quarantine_table.read()))


def merge_delivery(warehouse: Warehouse, delivery: Delivery) -> DataFrame:
    """Upsert a delivery's entities and hierarchy, leaving one row per `id_` in each table.

    Returns (table_name, id_, action) for the versions that were rewritten. Dictionaries are not
    merged.
    """
    spark = warehouse.spark
    table_names = [name for name in delivery if name in MERGED_TABLES]
    merge_plans = run_concurrently(
        spark, *(partial(_TableMergePlan, warehouse, delivery, n) for n in table_names)
    )

    stale_entities = union_by_name(plan.stale_things for plan in merge_plans).distinct()
    pre_merge_tasks = [
        partial(warehouse.table("stale_things").append, stale_entities),
        partial(quarantine, warehouse, delivery),
    ]
    if HIERARCHY in table_names:
        pre_merge_tasks.append(
            partial(_quarantine_rows_without_id, warehouse, delivery)
        )
    run_concurrently(spark, *pre_merge_tasks)
    run_concurrently(spark, *(plan.apply for plan in merge_plans))
    return union_by_name(
        plan.changes.selectExpr(f"'{name}' AS table_name", "id_", "action")
        for name, plan in zip(table_names, merge_plans)
    )


def refresh_search(warehouse: Warehouse, search_tables: SearchTables) -> None:
    """Recompute search rows for moved entities and for relabelled ones and their descendants."""
    stale_log = warehouse.table("stale_things")
    stale = stale_log.read()
    descendants = find_descendants(warehouse[HIERARCHY], stale.filter("relabelled"))
    search_tables.refresh(
        warehouse,
        materialize(union_by_name([stale.filter("NOT relabelled"), descendants])),
    )
    stale_log.overwrite(stale.limit(0))


def with_change_status(df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Add `outcome` (new, same or changed), comparing search rows to previous ones by `id_`."""
    row_hash = hash_text(to_json(struct(*df.columns))).alias("content")
    hashed = df.select("*", row_hash)
    new_hashes = materialize(
        hashed.select("content").subtract(previous_df.select(row_hash))
    )
    previous_ids = (
        previous_df.select("id_").distinct().withColumn("if_known", lit("changed"))
    )
    # Most rows are unchanged, and those excluded by the Bloom filter can skip the joins.
    bloom_filter = BloomFilter(new_hashes)
    candidates = (
        bloom_filter.passing(hashed)
        .join(new_hashes.withColumn("differs", lit(True)), "content", "left")
        .join(previous_ids, "id_", "left")
    )
    outcome = when(col("differs"), coalesce("if_known", lit("new"))).otherwise("same")
    return union_by_name([candidates, bloom_filter.others(hashed)]).select(
        *df.columns, outcome.alias("outcome")
    )
