"""Predefined corpus jobs. Each takes (spark, data_dir) and runs one operator over a whole table.

The directory contains `documents` (doc_id, text, ...), `labels` (doc_id, toxic), `benchmark`
(item_id, text) and `pages` (page_id, url), each stored as `<table>.parquet`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    crc32,
    get,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    to_json,
)

from adresar.functions.values import join_with_commas
from adresar.llm import bpe, licenses, toxicity
from adresar.llm.corpus import read_table, text_or_empty
from adresar.llm.decontamination import find_overlaps
from adresar.llm.hamming import fingerprint_to_hex
from adresar.llm.line_dedup import dedup_lines
from adresar.llm.near_dedup import group_near_duplicates
from adresar.llm.sharding import write_shards
from adresar.llm.substring_dedup import remove_repeats, split_on_whitespace
from adresar.sources.scratch import ScratchFolder

SHARDS = 24
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
URL_RULES = ()

_ID_BYTES = 8
_NUM_FOLDS = 5


def shuffled_shards(
    spark: SparkSession, data_dir: str, shards: int = SHARDS
) -> DataFrame:
    """Write the documents to shuffled shards of equal row counts and return a row manifest."""
    docs = read_table(spark, data_dir, "documents")
    sharded = write_shards(docs, f"{ScratchFolder(spark).uri}/shards", shards)
    return sharded.select(
        "doc_id",
        (octet_length(text_or_empty()).cast("bigint") + _ID_BYTES).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within one edit of an earlier line and report the removed line numbers."""
    return dedup_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "text",
        "n_lines",
        size("removed_lines").alias("n_removed"),
        "removed_lines",
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark passage, with the matching items and positions."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_overlaps(docs, benchmark)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    grouped = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return grouped.select(
        "doc_id", fingerprint_to_hex("fingerprint").alias("fingerprint"), "component_id"
    )


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are never trained on."""
    return crc32(col("doc_id").cast("string")) % _NUM_FOLDS == 0


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the documents and labels, excluding the `held_out` labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    examples = toxicity.sample_labelled_examples(docs, labels.filter(~held_out()))
    return toxicity.fit_model(docs, examples)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, with contributing terms and neighbour votes."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        array_join("terms", ",").alias("terms"),
        size(F.filter("neighbours", lambda neighbour: neighbour["toxic"])).alias(
            "toxic_neighbours"
        ),
        get("neighbours.similarity", 0).alias("best_similarity"),
    )


def load_default_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> bpe.Vocabulary:
    """Load `RANK_FILE` from `tokenizer_dir`, which defaults to the local path in $TOKENIZER_DIR."""
    base_uri = tokenizer_dir or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return bpe.read_vocabulary(spark, f"{base_uri}/{RANK_FILE}")


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = load_default_vocabulary(spark, tokenizer_dir)
    return bpe.encode(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(join_with_commas("token_ids"), 256).alias("ids_sha256"),
        sha2(bpe.decode("token_ids", vocabulary), 256).alias("decoded_sha256"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses. The base columns only count `LICENSE_NAMES` matches."""
    base_phrases = [notice.phrase for notice in licenses.LICENSE_NAMES]
    base_matches = F.filter(
        "notices", lambda notice: notice["phrase"].isin(base_phrases)
    )

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches["word"]).alias("first_word"),
        array_max(base_matches["word"]).alias("last_word"),
        format_labels(base_matches["label"]).alias("base_labels"),
        format_labels(concat(base_matches["label"], "licenses")).alias("labels"),
        "score",
        to_json(F.filter("notices", lambda notice: notice["best"])).alias("spans"),
    )


def repeat_free_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages and return word counts and a digest of the remaining words."""
    remaining_text = array_join(split_on_whitespace(text_or_empty()), " ")
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", sha2(remaining_text, 256).alias("kept_sha256")
    )
