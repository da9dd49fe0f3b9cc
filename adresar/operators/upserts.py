"""Compute the changes from upserting a delivery into the stored versions, keyed on `id_`.

Rows with the same key are resolved by latest `updatedate`, then delivered over stored, then by
greatest remaining column values. Outdated rows and reloaded deliveries are therefore no-ops.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnull, lit, struct, when

from adresar.operators import Register
from adresar.operators.joins import materialize_with_join_hint, union_by_name
from adresar.operators.versions import get_entity_rows, is_current


def _union_stored_and_delivered(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    sources = ((stored, False), (delivered, True))
    return union_by_name(
        df.withColumn("delivered", lit(is_delivered)) for df, is_delivered in sources
    )


def _precedence_key(columns: list[str]) -> Column:
    tiebreak_columns = [
        name for name in columns if name not in ("updatedate", "delivered")
    ]
    return struct("updatedate", "delivered", *tiebreak_columns)


def compute_merge_changes(
    stored: DataFrame, delivered: DataFrame, columns: list[str]
) -> DataFrame:
    """Return the row to upsert and its `action` for each `id_` that needs to be written.

    The action is inserted, updated, or kept when the stored rows are only deduplicated.
    `columns` are compared; `file_path` is passed through. Stored rows with no duplicate or
    delivered counterpart are filtered out first to avoid aggregating their wide rows.
    """
    combined = _union_stored_and_delivered(stored, delivered)
    candidate_ids = (
        combined.groupBy("id_")
        .agg(expr("max(delivered) OR count(*) > 1 AS contested"))
        .filter("contested")
    )
    distinct_rows = (
        combined.join(
            materialize_with_join_hint(candidate_ids.select("id_")), "id_", "left_semi"
        )
        .groupBy(*columns)
        .agg(
            F.max("delivered").alias("delivered"),
            count_if(~col("delivered")).alias("stored_copies"),
            F.max("file_path").alias("file_path"),
        )
    )
    latest_rows = distinct_rows.groupBy("id_").agg(
        F.max(_precedence_key(distinct_rows.columns)).alias("winner"),
        F.sum("stored_copies").alias("stored_rows"),
    )
    action = (
        when(col("stored_rows") == 0, "inserted")
        .when(col("stored_copies") == 0, "updated")
        .otherwise("kept")
    )
    return (
        latest_rows.select("winner.*", "stored_rows")
        .filter("stored_copies = 0 OR stored_rows > 1")
        .select(*columns, "file_path", action.alias("action"))
    )


def find_changed_entities(stored: Register, delivered: Register) -> DataFrame:
    """Return the entities that merging a delivery would add, retire or rename."""
    combined = _union_stored_and_delivered(
        get_entity_rows(stored), get_entity_rows(delivered)
    )
    precedence = _precedence_key(combined.columns)
    old_and_new_versions = (
        combined.groupBy("kind", "id_")
        .agg(
            F.max(when(~col("delivered"), precedence)).alias("old"),
            F.max(precedence).alias("new"),
        )
        .selectExpr("stack(2, 'old', old, 'new', new) AS (side, version)")
        .select("side", "version.*")
    )

    def get_latest_version(side: str) -> Column:
        version = struct("updatedate", "id_", "name")
        return F.max(when(col("side") == side, version)).alias(side)

    outcome = (
        when(isnull("old"), "added")
        .when(isnull("new"), "retired")
        .when(~col("old.name").eqNullSafe(col("new.name")), "renamed")
    )
    return (
        old_and_new_versions.filter(is_current())
        .groupBy("kind", "objectid")
        .agg(get_latest_version("old"), get_latest_version("new"))
        .withColumn("outcome", outcome)
        .filter("outcome IS NOT NULL")
        .selectExpr(
            "kind",
            "objectid",
            "outcome",
            "old.id_ AS old_id",
            "old.name AS old_name",
            "new.id_ AS new_id",
            "new.name AS new_name",
        )
    )
