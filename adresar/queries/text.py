"""Queries for each text analysis stage, and reports for tuning the analyzer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, posexplode, size

from adresar.functions.query_syntax import parse_alternatives
from adresar.functions.terms import GAP, lexemes, format_term_vector
from adresar.functions.tokens import tokenize_with_kinds
from adresar.operators.paths import with_terms
from adresar.operators.search_rows import (
    build_address_parts,
    derive_search_rows,
    build_search_rows,
)
from adresar.schema import HIERARCHY
from adresar.search import statistics
from adresar.sources import word_lists
from adresar.sources.dataset import Dataset
from adresar.sources.scratch import ScratchFolder


def _to_term_vectors(df: DataFrame, *key_columns: str) -> DataFrame:
    lexeme_count = size(lexemes("terms")).alias("lexeme_count")
    return df.select(
        *key_columns, format_term_vector("terms").alias("fts"), lexeme_count
    )


def stop_list(spark: SparkSession, folder: str) -> DataFrame:
    """Build the stop list from the dataset's word lists, read as files with one word per line."""
    word_lists_uri = (ScratchFolder(spark) / "word_lists").uri
    word_lists.write_word_lists(Dataset(spark, folder)["stop_words"], word_lists_uri)
    return word_lists.build_stop_list(
        word_lists.read_word_lists(spark, [word_lists_uri])
    )


def request_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request's classified tokens, including hyphenated words and their parts."""
    token_columns = posexplode(tokenize_with_kinds("request_text")).alias(
        "index", "found"
    )
    exploded = Dataset(spark, folder).requests.select("request_id", token_columns)
    return exploded.selectExpr("request_id", "index + 1 AS token_no", "found.*")


def term_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request's stemmed terms and positions, using the address index's analyzer."""
    data = Dataset(spark, folder)
    analyzed_requests = data.requests.withColumn(
        "terms", data.analyzer.terms("request_text")
    )
    return _to_term_vectors(analyzed_requests, "request_id")


def address_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stemmed search terms and positions of every hierarchy row that has a path."""
    data = Dataset(spark, folder)
    return _to_term_vectors(
        with_terms(data[HIERARCHY], data, data.analyzer), "id_", "objectid"
    )


def query_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every request into clauses, phrases, exclusions and lexemes."""
    data = Dataset(spark, folder)
    return (
        data.requests.select(
            "request_id", inline(parse_alternatives("request_text", data.analyzer))
        )
        .select("*", inline("atoms"))
        .select("*", posexplode("terms").alias("term_offset", "lexeme"))
        .filter(col("lexeme") != GAP)
        .select(
            "request_id",
            "atom_no",
            "term_offset",
            "clause_no",
            "negated",
            "phrase",
            "lexeme",
        )
    )


def stem_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return all words in the register's names with their Russian stems."""
    return statistics.stem_vocabulary(Dataset(spark, folder))


def lexeme_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Count the addresses containing each lexeme, to assess its selectivity and index footprint."""
    data = Dataset(spark, folder)
    return statistics.lexeme_frequencies(build_search_rows(data, data.analyzer))


def index_size_by_setting(spark: SparkSession, folder: str) -> DataFrame:
    """Measure index savings from the stop list, token kinds, stemming and omitting type words."""
    data = Dataset(spark, folder)
    return statistics.index_size_by_setting(data, data.analyzer)


def stop_list_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return type words missing from the stop list, with the number of requests using each."""
    data = Dataset(spark, folder)
    return statistics.stop_list_gaps(data, data.requests, data.analyzer)


def unsearchable_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return current names and numbers that produce no search terms."""
    data = Dataset(spark, folder)
    return statistics.unsearchable_names(data, data.analyzer)


def approx_region_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct lexeme and address counts, per region and overall."""
    data = Dataset(spark, folder)
    return statistics.region_vocabulary(build_search_rows(data, data.analyzer))


def approx_frequent_lexemes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the most frequent lexemes in the index, as candidates for the stop list."""
    data = Dataset(spark, folder)
    return statistics.frequent_lexemes(build_search_rows(data, data.analyzer))


def approx_address_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate address length quantiles per region, to check the search table's length limits."""
    data = Dataset(spark, folder)
    return statistics.length_quantiles(
        derive_search_rows(data[HIERARCHY], build_address_parts(data))
    )
