"""Detection of duplicate places registered under different ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    isnotnull,
    lower,
    regexp_replace,
    trim,
    when,
)

from adresar.functions.values import normalize_name, normalize_link_id
from adresar.operators import Register
from adresar.operators.graph import connected_components
from adresar.operators.joins import build_distinct_keys, lookup
from adresar.operators.placements import get_latest_placements
from adresar.operators.versions import get_current_versions
from adresar.schema import HIERARCHY, OBJECT
from adresar.sources.scratch import materialize


def find_duplicate_clusters(register: Register) -> DataFrame:
    """Cluster current places linked by the same GUID or the same parent, type and normalized name.

    Returns one row per place in a cluster of two or more; `cluster_id` is its minimum objectid.
    """
    places = materialize(
        get_current_versions(register, [OBJECT]).select(
            "objectid", "objectguid", "typename", "name"
        )
    )
    place_hierarchy = register[HIERARCHY].join(
        build_distinct_keys(places, "objectid"), "objectid", "left_semi"
    )
    parents = get_latest_placements(place_hierarchy).select(
        "objectid", normalize_link_id("parentobjid").alias("parent")
    )

    normalized_name = trim(regexp_replace(normalize_name("name"), r"[ \t\u00a0]+", " "))
    guid_key = when(col("objectguid") != "", array(lower("objectguid")))
    name_key = when(
        isnotnull("parent") & (normalized_name != ""),
        array(col("parent").cast("string"), "typename", normalized_name),
    )
    match_keys = materialize(
        places.join(parents, "objectid", "left").select(
            col("objectid").alias("a"),
            explode(array_compact(array(guid_key, name_key))).alias("key"),
        )
    )
    # Link each place to its group's minimum id to connect the group without generating all pairs.
    edges = lookup(
        match_keys, match_keys.groupBy("key").agg(F.min("a").alias("b")), "key"
    )
    members = connected_components(edges).toDF("objectid", "cluster_id")
    cluster_sizes = members.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    clustered = lookup(members.join(places, "objectid"), cluster_sizes, "cluster_id")
    return clustered.select("objectid", "name", "cluster_id", "cluster_size")
