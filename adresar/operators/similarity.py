"""Find near-duplicate names by the Jaccard similarity of their trigrams.

The search is exact. With trigrams sorted rarest first, two names that share t of them share two
among the first n - t + 2 of each (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012).
So only names that have such a *signature* of two rare trigrams in common are compared. Each
signature row includes a trigram bitmap, which prunes nearly all dissimilar pairs during the join,
so they are never shuffled.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from adresar.functions.values import normalize_name
from adresar.operators.joins import lookup
from adresar.operators.versions import is_current
from adresar.sources.scratch import materialize

_SIGNATURE_COLUMNS = ["first", "second"]
_BITMAP_COLUMNS = ["low_bits", "high_bits"]


def _with_trigrams(names: DataFrame) -> DataFrame:
    """Return (name, grams), with each name's trigrams sorted by ascending global frequency."""
    padded = concat(lit("  "), "name", lit(" "))
    trigrams = array_distinct(regexp_extract_all(padded, lit("(?s)(?=(...))."), 1))
    grams = names.select("name", explode(trigrams).alias("gram"))
    sorted_grams = sort_array(collect_list(struct("count", "gram")))
    with_counts = lookup(grams, grams.groupBy("gram").count(), "gram")
    return with_counts.groupBy("name").agg(sorted_grams["gram"].alias("grams"))


def _bitmap_word(word_index: int) -> Column:
    """Build one 64-bit word of a bitmap in which each trigram sets one bit."""

    def set_gram_bit(acc: Column, gram: Column) -> Column:
        bit_position = pmod(F.hash(gram), lit(64 * len(_BITMAP_COLUMNS)))
        is_in_word = (shiftright(bit_position, 6) == word_index).cast("bigint")
        return acc.bitwiseOR(call_function("shiftleft", is_in_word, bit_position))

    return aggregate("grams", expr("0L"), set_gram_bit)


def _generate_signatures(
    names: DataFrame, min_overlap_ratio: Fraction, side: str
) -> DataFrame:
    """Generate signatures that match each name to any sharing `min_overlap_ratio` of its trigrams.

    A long name has thousands of signatures, so each carries only its id and fixed-size metadata.
    """
    size = F.size("grams")
    min_overlap = greatest(
        ceil(size * min_overlap_ratio.numerator / min_overlap_ratio.denominator), lit(2)
    )
    prefix = F.slice("grams", 1, (size - min_overlap + 2).cast("int"))
    return (
        names.withColumns(
            {
                name: _bitmap_word(word_index)
                for word_index, name in enumerate(_BITMAP_COLUMNS)
            }
        )
        .select("*", posexplode(prefix).alias("index", "second"))
        # A blank name has a single trigram, which is used for both parts of the signature.
        .withColumn(
            "first", expr("explode(if(size(grams) = 1, grams, slice(grams, 1, index)))")
        )
        .select(
            *_SIGNATURE_COLUMNS,
            struct(size.alias("size"), "id", "index", *_BITMAP_COLUMNS).alias(side),
        )
    )


def _join_on_signature(
    longer: DataFrame, shorter: DataFrame, block_size: int
) -> DataFrame:
    """Join two sides on their signature, salting skewed signatures to spread them across tasks."""
    skewed_keys = longer.groupBy(*_SIGNATURE_COLUMNS).agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    skewed_keys = materialize(skewed_keys.filter("blocks > 1"))
    num_blocks = coalesce("blocks", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            lookup(df, skewed_keys, _SIGNATURE_COLUMNS)
            .withColumn("block", salt)
            .drop("blocks")
        )

    salted = with_salt(longer, pmod(xxhash64("a.id"), num_blocks))
    replicated = with_salt(shorter, explode(sequence(lit(0), num_blocks - 1)))
    return salted.join(replicated.hint("merge"), [*_SIGNATURE_COLUMNS, "block"])


def find_similar_names(
    places: DataFrame, threshold: Fraction = Fraction(3, 5), block_size: int = 256
) -> DataFrame:
    """Return all pairs of current place names whose similarity is at least `threshold`.

    Names are normalized to lower case, with ё replaced by е.
    """
    if not Fraction(1, 2) < threshold <= 1:
        raise ValueError("the threshold must be above 1/2 and at most 1")
    names = (
        places.filter(is_current())
        .select(normalize_name("name").alias("name"))
        .distinct()
    )
    # Materialize first so ids are stable across retries.
    names = materialize(_with_trigrams(names))
    names = materialize(names.withColumn("id", monotonically_increasing_id()))
    # Similar names share at least this fraction of their combined trigram count, and therefore at
    # least twice this fraction of the smaller count.
    min_overlap_ratio = threshold / (1 + threshold)
    pairs = _join_on_signature(
        _generate_signatures(names, threshold, "a"),
        _generate_signatures(names, 2 * min_overlap_ratio, "b"),
        block_size,
    )

    def meets_threshold(shared_count: Column) -> Column:
        return (
            shared_count * min_overlap_ratio.denominator
            >= col("sizes") * min_overlap_ratio.numerator
        )

    def select_names(side: str) -> DataFrame:
        return names.select(
            col("id").alias(f"id_{side}"), struct("name", "grams").alias(side)
        )

    overlap_upper_bound = expr("least(a.size - a.index, b.size - b.index) + 1")
    # Each bit that differs between two bitmaps implies a trigram that only one of the names has.
    hamming_distance = sum(
        expr(f"bit_count(a.{column} ^ b.{column})") for column in _BITMAP_COLUMNS
    )
    candidates = (
        pairs.withColumn("sizes", expr("a.size + b.size"))
        .filter(meets_threshold(shiftright(col("sizes") - hamming_distance, 1)))
        .filter(
            expr("(a.size, a.id) > (b.size, b.id)")
            & meets_threshold(overlap_upper_bound)
        )
        .selectExpr("a.id AS id_a", "b.id AS id_b", "sizes")
        .distinct()
    )
    overlap = F.size(array_intersect("a.grams", "b.grams"))
    return (
        candidates.join(select_names("a"), "id_a")
        .join(select_names("b"), "id_b")
        .filter(meets_threshold(overlap))
        .select(
            least("a.name", "b.name").alias("name_a"),
            greatest("a.name", "b.name").alias("name_b"),
            (overlap / (col("sizes") - overlap)).alias("similarity"),
        )
    )
