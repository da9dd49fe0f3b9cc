"""Stop word lists: words too common in addresses to be worth indexing."""

from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    collect_set,
    count,
    explode,
    lit,
    lower,
    sort_array,
    substring_index,
)

from adresar.functions.terms import Analyzer


def read_word_lists(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read text files with one word per line into (line, list_name) rows.

    `list_name` comes from the `list_name=<name>` partition folder if present, else the file name.
    """
    reader = spark.read.option("lineSep", "\n")
    lines = reader.text(list(paths))
    if "list_name" in lines.columns:
        lines = reader.schema("value string, list_name string").text(list(paths))
    else:
        lines = lines.withColumn(
            "list_name", substring_index("_metadata.file_name", ".", 1)
        )
    return lines.selectExpr("value AS line", "coalesce(list_name, '') AS list_name")


def write_word_lists(lines: DataFrame, folder: str) -> None:
    """Write (line, list_name) rows as text files, partitioned by `list_name`."""
    lines.select("line", "list_name").write.partitionBy("list_name").text(folder)


def load_default_stop_words(spark: SparkSession) -> DataFrame:
    """Load Spark's default Russian stop words as (line, list_name) rows."""
    words = explode(lit(StopWordsRemover.loadDefaultStopWords("russian")))
    return spark.range(1).select(words.alias("line"), lit("common").alias("list_name"))


def build_default_word_lists(types: DataFrame) -> DataFrame:
    """Union the default stop words with each type's `name` and `shortname`, minus trailing dots."""
    type_words = types.select(
        explode(array("name", "shortname")).alias("word")
    ).selectExpr("trim(TRAILING '.' FROM word) AS line", "'types' AS list_name")
    return load_default_stop_words(types.sparkSession).union(type_words)


def _words(lines: DataFrame) -> DataFrame:
    return lines.withColumn("word", lower(btrim("line", lit(" \t\r\n")))).filter(
        "word != ''"
    )


def build_stop_list(lines: DataFrame) -> DataFrame:
    """Return one row per trimmed, lowercased `word`, with its line count and source lists."""
    return (
        _words(lines)
        .groupBy("word")
        .agg(
            count("*").alias("line_count"),
            array_join(sort_array(collect_set("list_name")), ",").alias("list_names"),
        )
    )


def build_analyzer(lines: DataFrame, all_tokens: bool = False) -> Analyzer:
    """Build an analyzer that uses the given word lists as stop words.

    The stop list is configuration and does not grow with the register, so it is collected to the
    driver and embedded in the expressions as a hash set.
    """
    words = _words(lines).select("word").distinct().collect()
    return Analyzer(frozenset(row.word for row in words), all_tokens)
