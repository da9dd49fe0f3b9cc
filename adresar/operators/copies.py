"""Reconciliation of tables that should contain the same rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, exists, expr, lit, struct, to_json

from adresar.functions.values import hash_text
from adresar.operators.joins import BloomFilter, union_by_name
from adresar.sources.scratch import materialize


def count_row_occurrences(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each distinct row with its count per table, in columns named after the tables.

    Row hashes are counted first to avoid shuffling rows that occur exactly once in every table.
    """
    first_table = next(iter(tables.values()))
    row_hash = hash_text(to_json(struct(*first_table.columns))).alias("_content")
    tagged_rows = union_by_name(
        df.select("*", row_hash, lit(1).alias(name)) for name, df in tables.items()
    )
    count_columns = [F.count(name).alias(name) for name in tables]
    is_missing_or_duplicated = exists(array(*tables), lambda count: count != 1)
    hash_counts = tagged_rows.groupBy("_content").agg(*count_columns)
    bloom_filter = BloomFilter(
        materialize(hash_counts.filter(is_missing_or_duplicated).select("_content"))
    )
    candidate_counts = (
        bloom_filter.passing(tagged_rows)
        .groupBy(*first_table.columns)
        .agg(*count_columns)
    )
    matched_rows = bloom_filter.others(first_table.select("*", row_hash)).drop(
        "_content"
    )
    return union_by_name(
        [candidate_counts, matched_rows.withColumns(dict.fromkeys(tables, expr("1L")))]
    )
