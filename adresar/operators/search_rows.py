"""Build search table rows from hierarchy rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    length,
    struct,
    to_json,
    when,
)

from adresar.functions.terms import Analyzer, format_term_vector
from adresar.functions.values import normalize_region_code
from adresar.operators import Register
from adresar.operators.joins import union_by_name
from adresar.operators.labels import build_node_labels
from adresar.operators.paths import (
    LABEL_SEPARATOR,
    NAME_SEPARATOR,
    get_path_element_ids,
    resolve_paths,
)
from adresar.schema import ENTITY_TABLES, HIERARCHY, TYPE_TABLES
from adresar.sources.scratch import materialize, materialize_compact

SEARCH_COLUMNS = (
    "id_ objectid regioncode fulladdress geocoder_text fts record_json".split()
)

# Maximum lengths of the search table's text columns, in characters.
MAX_ADDRESS_LENGTH = 1000
MAX_GEOCODER_LENGTH = 500


def build_address_parts(
    register: Register, analyzer: Analyzer | None = None, **extra_arrays: Column
) -> DataFrame:
    """Materialize the parts that each entity contributes to its own and its descendants' addresses.

    These are its `label`, its `geo_name` and, given an analyzer, the `terms` of its plain name.
    Type names are excluded from the terms: they would bloat the index without adding selectivity.
    `extra_arrays` defines additional array columns derived from the `build_node_labels` output.
    """
    derived_columns = extra_arrays | (
        {"terms": analyzer.terms("name")} if analyzer else {}
    )
    parts = build_node_labels(register, bulk=True).withColumns(derived_columns)
    return materialize_compact(
        parts.select("objectid", "label", "geo_name", *derived_columns)
    )


def build_address_parts_for_paths(
    df: DataFrame, register: Register, analyzer: Analyzer
) -> DataFrame:
    """Build address parts for the entities in the given paths, plus any false positives."""
    path_ids = get_path_element_ids(df)
    entities = {name: path_ids.prune(register[name]) for name in ENTITY_TABLES}
    return build_address_parts(
        entities | {name: register[name] for name in TYPE_TABLES}, analyzer
    )


def with_search_text(
    df: DataFrame, register: Register, analyzer: Analyzer
) -> DataFrame:
    """Add `fulladdress`, `geocoder_text` and `fts` from `path`; all are null if the path is null.

    The paths need not exist in the hierarchy. Only the entities they reference are labelled.
    """
    df = materialize(df)
    parts = build_address_parts_for_paths(df, register, analyzer)
    resolved = resolve_paths(
        df, parts, label=LABEL_SEPARATOR, geo_name=NAME_SEPARATOR
    ).select(
        *df.columns,
        col("label").alias("fulladdress"),
        col("geo_name").alias("geocoder_text"),
        format_term_vector("terms").alias("fts"),
    )
    return union_by_name([resolved, df.filter("path IS NULL")])


def derive_search_rows(hierarchy: DataFrame, parts: DataFrame) -> DataFrame:
    """Derive one search row per hierarchy row with a path, using `build_address_parts` output.

    `reasons` lists a row's validation failures and is empty for valid rows. Extra array columns in
    `parts` are concatenated in path order, like the terms.
    """
    source = hierarchy.withColumn("region", normalize_region_code("regioncode"))
    resolved = resolve_paths(
        source, parts, label=LABEL_SEPARATOR, geo_name=NAME_SEPARATOR
    )
    record = struct("isactive", "updatedate", "objectid", col("id_").alias("id"))
    rejection_reasons = concat_ws(
        ",",
        when(length("label") > MAX_ADDRESS_LENGTH, "fulladdress:length"),
        when(length("geo_name") > MAX_GEOCODER_LENGTH, "geocoder_text:length"),
        when(isnull("region"), "regioncode:region"),
    )
    array_columns = [
        name for name in parts.columns if name not in ("objectid", "label", "geo_name")
    ]
    return resolved.select(
        "id_",
        "objectid",
        "isactive",
        coalesce("region", "regioncode").alias("regioncode"),
        col("label").alias("fulladdress"),
        col("geo_name").alias("geocoder_text"),
        to_json(record, {"ignoreNullFields": "false"}).alias("record_json"),
        rejection_reasons.alias("reasons"),
        *array_columns,
        *(
            [format_term_vector("terms").alias("fts")]
            if "terms" in array_columns
            else []
        ),
    )


def filter_accepted(search_rows: DataFrame) -> DataFrame:
    """Return the search rows that passed validation."""
    return search_rows.filter("reasons = ''").drop("reasons")


def filter_rejected(search_rows: DataFrame) -> DataFrame:
    """Return the search rows that failed validation and should be quarantined."""
    return search_rows.filter("reasons != ''")


def build_search_rows(
    register: Register, analyzer: Analyzer | None = None
) -> DataFrame:
    """Build the accepted search rows for a whole register; `terms` and `fts` require an analyzer."""
    return filter_accepted(
        derive_search_rows(register[HIERARCHY], build_address_parts(register, analyzer))
    )
