"""Helpers for reading a corpus and joining results back to its documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from adresar.session import configure_session

TEXT_SPARK_CONF = {
    # Documents are long, so limit Arrow batches by size rather than by row count.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Each step materializes its result, after which its shuffle files only waste disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`, applying any `TEXT_SPARK_CONF` options not already set."""
    for key, value in TEXT_SPARK_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return configure_session(spark).read.parquet(f"{folder}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column as a string, replacing null with an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def document_key() -> Column:
    """Build a `doc` key that sorts by id; a text hash disambiguates null or duplicate ids."""
    fields = col("doc_id").cast("bigint").alias("id"), xxhash64(text_or_empty()).alias(
        "version"
    )
    return struct(*fields).alias("doc")


def generate_temp_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that do not collide with the columns of `df`."""
    prefix = "_" * (
        1 + max((len(c) - len(c.lstrip("_")) for c in df.columns), default=0)
    )
    return [prefix + name for name in base_names]


def with_derived_columns(
    df: DataFrame, value: Column, derive: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Evaluate `value` once per row and add the columns that `derive` builds from it."""
    (temp_col,) = generate_temp_column_names(df, "value")
    return (
        df.withColumn(temp_col, value).withColumns(derive(col(temp_col))).drop(temp_col)
    )


def annotate_documents(
    docs: DataFrame,
    annotations: DataFrame,
    derive: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left-join `annotations` to `docs` and add the columns that `derive` builds from each match.

    `annotations` must have at most one row per `document_key`. `derive` receives that row as a
    struct, or null if there is no match.
    """
    key_col, struct_col = generate_temp_column_names(docs, "doc", "fact")
    structs = annotations.select(struct("*").alias(struct_col))
    # A separate join key column lets Spark prune an unused text column before the shuffle.
    joined = docs.withColumn(key_col, document_key()).join(
        structs, col(key_col) == col(struct_col)["doc"], "left"
    )
    return joined.withColumns(derive(col(struct_col))).drop(key_col, struct_col)
