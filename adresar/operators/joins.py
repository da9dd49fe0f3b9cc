"""Union helpers and skew-tolerant joins."""

from collections.abc import Iterable, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from adresar.functions.values import ColumnOrName
from adresar.operators import Register
from adresar.session import PARQUET_CODEC, PUSHED_KEYS
from adresar.sources.scratch import ScratchFolder, materialize

SIEVE_WORDS = 1 << 20

_ROW_OVERHEAD_BYTES = 32


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tables(
    register: Register, tables: Iterable[str], columns: Iterable[str] = ("*",)
) -> DataFrame:
    """Union the given columns of several tables, prepending a `table_name` column."""
    return union_by_name(
        register[name].selectExpr(f"'{name}' AS table_name", *columns)
        for name in tables
    )


def listed(spark: SparkSession, name: str, values: Iterable[str]) -> DataFrame:
    """Create a single-column DataFrame from a few strings without starting a Python worker."""
    exploded_values = explode(lit(list(values)).cast("array<string>"))
    return spark.range(0, 1, numPartitions=1).select(exploded_values.alias(name))


def lookup(
    rows: DataFrame, table: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join `rows`, whose join key may be skewed, to a lookup `table` with few rows per key.

    Adaptive query execution splits a skewed key across tasks, but only if both sides come directly
    from a shuffle. A table already grouped by the key would skip its shuffle and disable that
    optimization, so its rows are packed and inlined to hide their partitioning from Spark.
    """
    return rows.join(table.select(inline(array(struct("*")))), on, how)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def materialize_with_join_hint(df: DataFrame) -> DataFrame:
    """Materialize a join input with a broadcast hint if it is small, otherwise a sort-merge hint.

    Unlike a runtime broadcast decision, this avoids shuffling the much larger side of the join.
    The size limit is the session's `spark.sql.autoBroadcastJoinThreshold`.
    """
    threshold = get_broadcast_threshold(df.sparkSession)
    folder = ScratchFolder(df.sparkSession)
    materialized = folder.store(df, codec=PARQUET_CODEC)

    def estimate_uncompressed_size() -> int:
        row_bytes = octet_length(struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
        return (
            materialized.select(row_bytes.alias("bytes")).agg(F.sum("bytes")).first()[0]
            or 0
        )

    can_broadcast = (
        folder.size() <= threshold and estimate_uncompressed_size() <= threshold
    )
    return materialized.hint("broadcast" if can_broadcast else "merge")


def build_distinct_keys(rows: DataFrame, key: ColumnOrName) -> DataFrame:
    """Materialize a key's distinct values with a join hint, for a semi-join or anti-join."""
    return materialize_with_join_hint(rows.select(key).distinct())


class BloomFilter:
    """A Bloom filter over key columns that filters a table without shuffling it.

    It has at most `SIEVE_WORDS` rows, so it can be broadcast regardless of the number of keys. More
    keys only raise the false positive rate. Null is treated as a regular key value.
    """

    def __init__(self, keys: DataFrame):
        key_hash = xxhash64(
            *(col(field.name).try_cast(field.dataType) for field in keys.schema)
        )
        bit_positions = (
            shiftrightunsigned(key_hash, shift).cast("int") for shift in (40, 46, 52)
        )
        bit_masks = (
            call_function("shiftleft", expr("1L"), position)
            for position in bit_positions
        )
        word_index = key_hash.bitwiseAND(SIEVE_WORDS - 1)
        mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bit_masks)
        self._words = keys.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        self._passes = (word_index == col("_word")) & (
            mask.bitwiseAND(bitwise_not("_bits")) == 0
        )

    def passing(self, table: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus any false positives."""
        return table.join(broadcast(self._words), self._passes, "left_semi")

    def others(self, table: DataFrame) -> DataFrame:
        """Return the rows excluded by `passing`, none of which has a matching key."""
        return table.join(broadcast(self._words), self._passes, "left_anti")

    def marked(self, table: DataFrame, name: str) -> DataFrame:
        """Add a boolean column indicating whether each row passes the filter."""
        joined = table.join(broadcast(self._words), self._passes, "left")
        return joined.withColumn(name, isnotnull("_word")).drop("_word", "_bits")


def split_by_key_frequency(
    rows: DataFrame, keys: Sequence[ColumnOrName], few: int = 1, once: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key is guaranteed to occur at most `few` times, and the rest.

    Only key hashes are shuffled, so when most keys are unique, most rows can skip aggregation. The
    input is read three times and should be materialized or cheap to recompute. Set `once` to
    materialize the frequent hashes when the two outputs are used in separate jobs.
    """
    hashed = rows.withColumn("_hash", xxhash64(*keys))
    frequent_hashes = (
        hashed.groupBy("_hash").count().filter(col("count") > few).select("_hash")
    )
    bloom_filter = BloomFilter(
        materialize(frequent_hashes) if once else frequent_hashes
    )
    return bloom_filter.others(hashed).drop("_hash"), bloom_filter.passing(hashed).drop(
        "_hash"
    )


class KeySet:
    """A set of distinct keys for filtering much larger tables.

    Sets of up to `PUSHED_KEYS` keys are collected into `listed` and pushed down as predicates, so
    scans can skip partitions, files and pages. Larger sets use a Bloom filter and a join. Null is
    treated as a regular key value.
    """

    def __init__(self, keys: DataFrame):
        self.distinct = keys.distinct()
        collected_keys = self.distinct.take(PUSHED_KEYS + 1)
        self.listed = collected_keys if len(collected_keys) <= PUSHED_KEYS else None

    @cached_property
    def rows(self) -> DataFrame:
        """The distinct keys, materialized with a join hint."""
        return materialize_with_join_hint(self.distinct)

    @cached_property
    def _sieve(self) -> BloomFilter:
        return BloomFilter(self.rows)

    def is_empty(self) -> bool:
        """Return whether the set has no keys."""
        return self.listed == []

    def prune(self, table: DataFrame) -> DataFrame:
        """Drop the rows that can be ruled out without shuffling the table."""
        if self.listed is None:
            return self._sieve.passing(table)
        for name in self.distinct.columns:
            values = {row[name] for row in self.listed}
            predicate = col(name).isin(sorted(values - {None}))
            table = table.filter(
                predicate | isnull(name) if None in values else predicate
            )
        return table

    def among(self, table: DataFrame) -> DataFrame:
        """Return the rows with a matching key. Composite keys may produce false positives."""
        if self.listed is not None:
            return self.prune(table)
        key_columns = self.distinct.columns
        join_conditions = [
            col(name).eqNullSafe(col(f"_{name}")) for name in key_columns
        ]
        keys = self.rows.toDF(*(f"_{name}" for name in key_columns))
        return self.prune(table).join(keys, join_conditions, "left_semi")
