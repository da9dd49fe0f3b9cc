"""Resolve paths of ancestor ids into addresses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    flatten,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from adresar.functions.terms import Analyzer
from adresar.functions.values import hash_text, parent_path
from adresar.operators import Register
from adresar.operators.joins import KeySet, lookup
from adresar.operators.labels import GEOCODED_KINDS, build_node_labels, get_node_names
from adresar.schema import HIERARCHY
from adresar.sources.scratch import materialize

LABEL_SEPARATOR = ", "
NAME_SEPARATOR = " "


def _concat_step_values(name: str, separator: str | None) -> Column:
    """Concatenate the `_steps` values. Return null if there is no text, to avoid an extra separator."""
    values = array_compact(f"_steps._node.{name}")
    if separator is None:
        return flatten(values).alias(name)
    return when(size(values) > 0, array_join(values, separator)).alias(name)


def _append_to_parent_value(name: str, separator: str | None) -> Column:
    """Append the last path element's value to the parent path's value."""
    parent_value = col(f"_above.{name}")
    node_value = col(f"_node.{name}")
    if separator is None:
        return coalesce(concat(parent_value, node_value), parent_value).alias(name)
    return concat_ws(separator, parent_value, node_value).alias(name)


def resolve_paths(df: DataFrame, nodes: DataFrame, **separators: str) -> DataFrame:
    """Look up every `path` element in `nodes`, a materialized table keyed by `objectid`.

    Each non-key column of `nodes` is added, concatenated in path order: arrays are flattened, and
    strings are joined with the separator passed under the column's name. Nulls and unknown ids are
    skipped. Rows with a null path are dropped; all others produce exactly one output row.

    Siblings share a parent path, so only distinct parent paths are exploded and re-aggregated. A
    region's id is therefore joined once per parent rather than once per address. The input rows
    are never exploded and need no unique key.
    """
    column_separators = {
        name: separators.get(name) for name in nodes.columns if name != "objectid"
    }
    # Avoid a broadcast: `nodes` grows with the register, and Parquet size poorly predicts memory use.
    nodes = nodes.select(
        col("objectid").alias("_id"), struct(*column_separators).alias("_node")
    )
    nodes = nodes.hint("merge")
    split_paths = df.filter("path IS NOT NULL").withColumns(
        {"_parent": parent_path("path"), "_id": try_element_at("path", lit(-1))}
    )
    steps = expr(
        "collect_list(struct(_step, _id, _node)) FILTER (WHERE _step IS NOT NULL)"
    )
    parents = (
        split_paths.groupBy("_parent")
        .agg(hash_text(col("_parent").cast("string")).alias("_key"))
        .select("_key", posexplode_outer("_parent").alias("_step", "_id"))
        .join(nodes, "_id", "left")
        .groupBy("_key")
        .agg(sort_array(steps).alias("_steps"))
        .select(
            col("_steps._id").alias("_parent"),
            struct(
                *map(_concat_step_values, column_separators, column_separators.values())
            ).alias("_above"),
        )
    )
    # Sorting on a hash first avoids most array comparisons in the sort-merge join.
    parent_hash = xxhash64("_parent").alias("_hash")
    resolved = (
        split_paths.join(nodes, "_id", "left")
        .select("*", parent_hash)
        .join(
            parents.select("*", parent_hash).hint("merge"), ["_hash", "_parent"], "left"
        )
    )
    return resolved.select(
        *df.columns,
        *map(_append_to_parent_value, column_separators, column_separators.values()),
    )


def get_path_element_ids(df: DataFrame) -> KeySet:
    """Return the distinct objectids that appear in any row's `path`."""
    return KeySet(df.select(explode("path").alias("objectid")))


def find_descendants(hierarchy: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Return the `objectid` of every hierarchy row whose path contains one of the ancestors."""
    ancestor_keys = KeySet(ancestors.select(col("objectid").alias("ancestor")))
    if ancestor_keys.listed is not None:
        ids = lit([row.ancestor for row in ancestor_keys.listed]).cast("array<bigint>")
        return hierarchy.filter((size(ids) > 0) & arrays_overlap("path", ids)).select(
            "objectid"
        )
    steps = hierarchy.select("objectid", explode("path").alias("ancestor"))
    return ancestor_keys.among(steps).select("objectid")


def explode_path_steps(register: Register) -> DataFrame:
    """Return one row per hierarchy row and path element, with that ancestor's label and names."""
    nodes = build_node_labels(register).selectExpr(
        "objectid AS element_id", "label", "name", "geo_name"
    )
    steps = register[HIERARCHY].selectExpr(
        "id_", "objectid", "posexplode(path) AS (i, element_id)"
    )
    return lookup(steps, nodes, "element_id").selectExpr(
        "id_", "objectid", "i + 1 AS step_no", *nodes.columns
    )


def with_full_address(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add `fulladdress`, the labels along the path joined by commas, and their `label_count`."""
    nodes = labels.filter("label IS NOT NULL").select(
        "objectid", array("label").alias("labels")
    )
    return resolve_paths(df, materialize(nodes)).select(
        *df.columns,
        array_join("labels", LABEL_SEPARATOR).alias("fulladdress"),
        size("labels").alias("label_count"),
    )


def with_geocoder_text(df: DataFrame, register: Register) -> DataFrame:
    """Add `geocoder_text`: the place names and house number along the path, without type names."""
    nodes = get_node_names(register, GEOCODED_KINDS).withColumnRenamed(
        "name", "geocoder_text"
    )
    return resolve_paths(df, materialize(nodes), geocoder_text=NAME_SEPARATOR)


def with_terms(df: DataFrame, register: Register, analyzer: Analyzer) -> DataFrame:
    """Add `terms`: the search terms extracted from the plain names and numbers along the path."""
    nodes = get_node_names(register).select(
        "objectid", analyzer.terms("name").alias("terms")
    )
    return resolve_paths(df, materialize(nodes))
