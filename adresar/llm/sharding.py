"""Seeded uniform shuffle of a corpus into shards of equal row counts, in pure Spark SQL.

The first pass partitions rows by a seeded hash into buckets that fit in memory. The second applies
a Fisher-Yates shuffle to each bucket. Concatenating the buckets gives a uniform permutation of the
corpus, which is split into shards. Full rows cross the network only once. Only rows with duplicate
id and text are salted beforehand, so that they are distributed like any other rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    count,
    expr,
    flatten,
    get,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from adresar.functions.values import let
from adresar.llm.corpus import generate_temp_column_names, text_or_empty
from adresar.operators.joins import materialize_with_join_hint
from adresar.sources.scratch import materialize

BUCKET_BYTES = 32 << 20

_ROW_OVERHEAD_BYTES = 256
_RUN_BITS = 12


def fisher_yates(draws: Column) -> Column:
    """Return each element's final position when step i swaps positions i and `draws[i]` <= i.

    SQL cannot swap in place, so each element's moves are traced instead. Element i first moves to
    `draws[i]`. It stays there until a later step j draws that position and moves it to position j,
    and so on. One sort finds the next draw of every position, and pointer doubling resolves the
    chains of moves.
    """

    def make_move(position: Column, step: Column, is_drawn: bool) -> Column:
        return struct(
            position.alias("place"), step.alias("step"), lit(is_drawn).alias("drawn")
        )

    def with_next_draw(moves: Column) -> Column:
        def add_next_step(move: Column, index: Column) -> Column:
            next_move = get(moves, index + 1)
            return move.withField(
                "taken_by", when(next_move.place == move.place, next_move.step)
            )

        return transform(moves, add_next_step)

    def resolve_chains(moves: Column) -> Column:
        """For each step i, return the final position of the element swapped into position i."""
        step_moves = F.filter(moves, lambda move: ~move.drawn)
        next_positions = transform(
            step_moves, lambda move: coalesce(move.taken_by, move.place)
        )
        iterations = sequence(lit(0), ceil(log2(size(moves))).cast("int"))
        return aggregate(
            iterations,
            next_positions,
            lambda acc, _: transform(acc, lambda pos: acc[pos]),
        )

    def get_final_positions(moves: Column, resolved: Column) -> Column:
        def resolve_move(move: Column) -> Column:
            position = coalesce(resolved[move.taken_by], move.place)
            return struct(move.step, position.alias("place"))

        drawn_moves = F.filter(moves, lambda move: move.drawn)
        return sort_array(transform(drawn_moves, resolve_move))["place"]

    swaps = transform(
        draws,
        lambda draw, step: array(
            make_move(draw, step, True), make_move(step, step, False)
        ),
    )
    return let(
        let(sort_array(flatten(swaps)), with_next_draw),
        lambda moves: let(
            resolve_chains(moves), lambda resolved: get_final_positions(moves, resolved)
        ),
    )


def _compute_bucket_permutations(buckets: DataFrame, seed: int) -> DataFrame:
    """Return the global row offset (`before`) and row permutation (`places`) of each `bucket`."""
    counts = buckets.groupBy("bucket").agg(count("*").alias("rows"))
    # This unpartitioned window is small: one row per bucket, i.e. per task of the second pass.
    offset = F.sum("rows").over(Window.orderBy("bucket")) - col("rows")

    def draw_swap_index(step: Column) -> Column:
        return pmod(xxhash64(lit(seed), "bucket", step), step + 1).cast("int")

    draws = transform(sequence(lit(0), col("rows") - 1), draw_swap_index)
    repartitioned = materialize(counts.withColumn("before", offset)).repartition(
        "bucket"
    )
    return repartitioned.select("bucket", "before", fisher_yates(draws).alias("places"))


def _salt_duplicate_keys(duplicates: DataFrame, key_col: str) -> DataFrame:
    """Salt `key_col` by hashing it with the row's number among the rows that share the key.

    Rows are numbered within small chunks and offset by cumulative chunk counts, so no single task
    receives all duplicates of a key. Chunk ids and salted keys are materialized to keep task
    retries deterministic.
    """
    chunk_col, offset_col = generate_temp_column_names(duplicates, "run", "before")
    chunk_id = shiftright(monotonically_increasing_id(), _RUN_BITS)
    chunked = materialize(duplicates.withColumn(chunk_col, chunk_id))
    offset = F.sum("count").over(Window.partitionBy(key_col).orderBy(chunk_col)) - col(
        "count"
    )
    offsets = materialize(
        chunked.groupBy(key_col, chunk_col)
        .count()
        .select(key_col, chunk_col, offset.alias(offset_col))
    )
    salt = col(offset_col) + row_number().over(
        Window.partitionBy(key_col, chunk_col).orderBy("doc_id")
    )
    salted = chunked.join(offsets, [key_col, chunk_col]).withColumn(
        key_col, xxhash64(key_col, salt)
    )
    return materialize(salted.drop(chunk_col, offset_col))


def shuffle_into_shards(
    docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Add `shard` (0 to `shards` - 1) and `slot`, the zero-based row index within the shard.

    Shard row counts differ by at most one. Every row is preserved and gets its own slot, including
    rows with nulls. Duplicate rows are placed independently, however many there are. The result
    depends only on ids, texts and the parameters, not on input order or partitioning, so task
    retries are deterministic.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    temp_cols = generate_temp_column_names(
        docs, "lot", "bucket", "step", "before", "places"
    )
    key_col, bucket_col, index_col, offset_col, permutation_col = temp_cols
    keyed_docs = docs.withColumn(
        key_col, xxhash64(lit(seed), "doc_id", text_or_empty())
    )
    row_bytes = octet_length(text_or_empty()).cast("bigint") + _ROW_OVERHEAD_BYTES
    keys = materialize(keyed_docs.select(key_col, row_bytes.alias("size")))
    n_rows, n_bytes = (
        max(n or 0, 1) for n in keys.agg(count("*"), F.sum("size")).first()
    )
    n_buckets = -(-n_bytes // bucket_bytes)

    duplicate_keys = materialize_with_join_hint(
        keys.groupBy(key_col).count().filter("count > 1").select(key_col)
    )
    if not duplicate_keys.isEmpty():
        salted = _salt_duplicate_keys(
            keyed_docs.join(duplicate_keys, key_col, "left_semi"), key_col
        )
        keyed_docs = keyed_docs.join(duplicate_keys, key_col, "left_anti").unionByName(
            salted
        )
        keys = (
            keys.join(duplicate_keys, key_col, "left_anti")
            .select(key_col)
            .union(salted.select(key_col))
        )

    bucket_id = pmod(key_col, lit(n_buckets)).cast("int")
    permutations = _compute_bucket_permutations(
        keys.select(bucket_id.alias("bucket")), seed
    )
    permutations = permutations.toDF(
        bucket_col, offset_col, permutation_col
    ).repartitionById(n_buckets, bucket_col)
    bucketed = keyed_docs.withColumn(bucket_col, bucket_id).repartitionById(
        n_buckets, bucket_col
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy(bucket_col).orderBy("doc_id", key_col)) - 1
    )
    position = f"({offset_col} + {permutation_col}[{index_col}])"
    shard = f"({position} * {shards} div {n_rows})"
    slot = f"{position} - ({shard} * {n_rows} + {shards - 1}) div {shards}"
    return (
        bucketed.withColumn(index_col, index_in_bucket)
        .join(permutations.hint("merge"), bucket_col)
        .withColumns({"shard": expr(shard).cast("int"), "slot": expr(slot)})
        .drop(*temp_cols)
    )


def write_shards(
    docs: DataFrame,
    output_dir: str,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the `shuffle_into_shards` result as `shard=<n>/*.parquet` and read it back.

    `output_dir` must not exist yet. Reading a shard's files in filename order yields its rows in
    slot order.
    """
    sharded = shuffle_into_shards(docs, shards, seed, bucket_bytes)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(output_dir)
