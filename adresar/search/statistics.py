"""Reports for tuning the index: its contents, what drives its size, and unsearchable names."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_prepend,
    array_remove,
    array_union,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    length,
    lit,
    map_from_arrays,
    percentile_approx,
    posexplode,
    size,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from adresar.functions.stemmer import stem
from adresar.functions.terms import GAP, Analyzer, lexemes
from adresar.functions.tokens import tokenize, words
from adresar.functions.values import let
from adresar.operators import Register
from adresar.operators.joins import listed, union_by_name
from adresar.operators.search_rows import (
    filter_accepted,
    build_address_parts,
    derive_search_rows,
)
from adresar.operators.versions import (
    union_dictionaries,
    get_current_versions,
    get_entity_rows,
)
from adresar.schema import HIERARCHY
from adresar.sources.scratch import materialize

# Theta sketches of 2^14 hashes are exact up to that many values and within about 1% beyond.
_SKETCH_BITS = 14
# With this many tracked items, a frequent-items sketch's error is at most 3.5 / 2^14 of the total.
_TRACKED_LEXEMES = 12_000
_SKETCH_FAN_IN = 64


def stem_vocabulary(register: Register) -> DataFrame:
    """Return every word in any version of any name, with its stem and occurrence count."""
    return (
        get_entity_rows(register)
        .groupBy("name")
        .count()
        .select(explode(words("name")).alias("token"), "count")
        .groupBy("token")
        .agg(stem("token").alias("lexeme"), F.sum("count").alias("occurrences"))
    )


def lexeme_frequencies(rows: DataFrame) -> DataFrame:
    """Count the search rows, occurrences and regions for each lexeme."""
    # Adding GAP to every row gives the total row count in the same pass.
    exploded_terms = explode(array_union("terms", array(lit(GAP))))
    occurrences = size("terms") - size(array_remove("terms", col("lexeme")))
    counts = materialize(
        rows.withColumn("lexeme", exploded_terms)
        .groupBy("lexeme")
        .agg(
            count("*").alias("row_count"),
            F.sum(occurrences).alias("occurrences"),
            count_distinct("regioncode").cast("int").alias("region_count"),
        )
    )
    total_rows = counts.filter(col("lexeme") == GAP).select("row_count").scalar()
    share = col("row_count") / total_rows
    return counts.filter(col("lexeme") != GAP).withColumn("row_share", share)


def index_size_by_setting(register: Register, analyzer: Analyzer) -> DataFrame:
    """Measure index size as configured and with each of its four optimizations disabled in turn."""
    settings = {
        "standard": analyzer.terms("name"),
        "no_stop_list": replace(analyzer, stop_words=frozenset()).terms("name"),
        "all_tokens": replace(analyzer, all_tokens=True).terms("name"),
        "no_stemming": replace(analyzer, stemming=False).terms("name"),
        "with_type_words": analyzer.terms("label"),
    }
    rows = filter_accepted(
        derive_search_rows(
            register[HIERARCHY], build_address_parts(register, **settings)
        )
    )
    per_lexeme = (
        rows.select(explode(map_from_arrays(lit(list(settings)), array(*settings))))
        .toDF("setting", "terms")
        .withColumn("kept", array_remove("terms", GAP))
        .selectExpr("*", "posexplode_outer(array_distinct(kept)) AS (i, lexeme)")
        .groupBy("setting", "lexeme")
        .agg(
            count("*").alias("rows"), expr("sum(if(i = 0, size(kept), 0)) AS positions")
        )
    )
    return (
        union_by_name([per_lexeme, listed(rows.sparkSession, "setting", settings)])
        .fillna(0)
        .groupBy("setting")
        .agg(
            count("lexeme").alias("lexeme_count"),
            expr("sum(if(lexeme IS NULL, 0, rows)) AS posting_count"),
            F.sum("positions").alias("position_count"),
            expr("sum(if(lexeme IS NULL, rows, 0)) AS empty_rows"),
        )
    )


def stop_list_gaps(
    register: Register, requests: DataFrame, analyzer: Analyzer
) -> DataFrame:
    """Find type words that are missing from the stop list.

    Type words are not indexed, so a request that contains one of these fails to match.
    """
    missing_words = (
        union_dictionaries(register)
        .withColumn("token", explode(words(concat_ws(" ", "name", "shortname"))))
        .filter(~col("token").isin(sorted(analyzer.stop_words)))
        .groupBy("token")
        .agg(count_distinct("table_name", "id_").alias("type_count"))
    )
    request_counts = (
        requests.select(
            explode(array_distinct(tokenize("request_text"))).alias("token")
        )
        .groupBy("token")
        .agg(count("*").alias("request_count"))
    )
    return missing_words.join(request_counts, "token", "left").fillna(
        {"request_count": 0}
    )


def unsearchable_names(register: Register, analyzer: Analyzer) -> DataFrame:
    """Return the current names and numbers that produce no lexemes, with the reason."""

    def get_reason(terms: Column) -> Column:
        return (
            when(array_max(terms) == GAP, "stop_words")
            .when(size(terms) > 0, None)
            .when(size(tokenize("name")) > 0, "dropped_kinds")
            .otherwise("no_tokens")
        )

    classified = get_current_versions(register).withColumn(
        "reason", let(analyzer.terms("name"), get_reason)
    )
    return classified.filter("reason IS NOT NULL").select(
        "kind", "objectid", "name", "reason"
    )


def region_vocabulary(rows: DataFrame) -> DataFrame:
    """Estimate distinct lexeme and address counts per region, with totals in an "all" row."""
    # Sketches skip empty strings such as gaps. The "@" prefix ensures an empty address is counted.
    items = array_prepend("terms", concat(lit("@"), "fulladdress"))

    def build_sketch(condition: str) -> Column:
        return theta_sketch_agg(when(expr(condition), col("item")), _SKETCH_BITS)

    regional = materialize(
        rows.select("regioncode", posexplode(items).alias("i", "item"))
        .groupBy("regioncode")
        .agg(
            expr("count_if(i = 0) AS row_count"),
            build_sketch("i = 0").alias("addresses"),
            build_sketch("i > 0").alias("lexemes"),
        )
    )
    overall = regional.agg(
        lit("all").alias("regioncode"),
        expr("coalesce(sum(row_count), 0) AS row_count"),
        *(
            theta_union_agg(name, _SKETCH_BITS).alias(name)
            for name in ("lexemes", "addresses")
        ),
    )
    return union_by_name([regional, overall]).select(
        "regioncode",
        "row_count",
        theta_sketch_estimate("lexemes").alias("lexeme_estimate"),
        theta_sketch_estimate("addresses").alias("address_estimate"),
    )


def frequent_lexemes(rows: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find lexemes with roughly `min_share` or more of all postings, using mergeable sketches.

    The error in `count_estimate` is less than 0.0003 of `total_postings`.
    """
    sketches = (
        rows.select(explode(lexemes("terms")).alias("lexeme"))
        .groupBy((spark_partition_id() % _SKETCH_FAN_IN).alias("group"))
        .agg(
            expr(f"approx_top_k_accumulate(lexeme, {_TRACKED_LEXEMES}) AS sketch"),
            count("*").alias("total_postings"),
        )
    )
    estimates = expr(f"approx_top_k_estimate(sketch, {_TRACKED_LEXEMES})")
    return (
        # Grouping by a constant merges the sketches into one row, or no rows for empty input.
        sketches.groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {_TRACKED_LEXEMES}) AS sketch"),
            F.sum("total_postings").alias("total_postings"),
        )
        .select(inline(estimates).alias("lexeme", "count_estimate"), "total_postings")
        .filter(col("count_estimate") >= min_share * col("total_postings"))
    )


def length_quantiles(
    derived: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of both text lengths per valid region, including overlong rows."""
    measures = ["fulladdress", "geocoder_text"]
    estimates = percentile_approx(
        "length", [percentile / 100 for percentile in percentiles]
    )
    return (
        derived.filter(~col("reasons").contains("regioncode"))
        .select("regioncode", *(length(name).alias(name) for name in measures))
        .unpivot("regioncode", measures, "measure", "length")
        .groupBy("regioncode", "measure")
        .agg(
            map_from_arrays(lit(list(percentiles)), estimates).alias("estimates"),
            F.max("length").alias("max_length"),
            count("*").alias("row_count"),
        )
        .selectExpr(
            "regioncode",
            "measure",
            "explode(estimates) AS (percentile, length_estimate)",
            "max_length",
            "row_count",
        )
    )
