"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, encode.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing the corpus, its
labels and the benchmark. All stages except the last preserve their input columns. See `adresar.llm`
for how nulls, duplicate rows, extra columns and empty tables are handled.
"""

import argparse
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from adresar import session
from adresar.llm import bpe
from adresar.llm.corpus import read_table
from adresar.llm.decontamination import decontaminate
from adresar.llm.line_dedup import drop_duplicate_lines
from adresar.llm.near_dedup import drop_near_duplicates
from adresar.llm.queries import load_default_vocabulary, train_toxicity_model
from adresar.llm.toxicity import drop_toxic
from adresar.sources.location import Location
from adresar.sources.scratch import ScratchFolder, materialize, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not. Null text is scored as empty."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line and recompute `n_chars`.

    No rows are dropped and null text stays null. The next stage deduplicates documents left empty.
    """
    return drop_duplicate_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and very short texts never match."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return (doc_id, token_ids, n_tokens, decoded_sha256) per row. Null text yields no tokens.

    The hash is computed from the decoded tokens, so it can be compared with the source text's hash.
    """
    vocabulary = load_default_vocabulary(spark)
    # Encoding and decoding in one task would need two Python workers, which executors keep alive.
    return materialize(bpe.encode(docs, vocabulary)).withColumns(
        {
            "n_tokens": size("token_ids").cast("bigint"),
            "decoded_sha256": sha2(bpe.decode("token_ids", vocabulary), 256),
        }
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the documents in `sf_dir`, materializing each stage's output.

    A stage's temporary input and intermediate tables are deleted as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for _, stage in STAGES:
        stage_dir = ScratchFolder(spark)
        with scratch_scope(spark):
            docs = stage_dir.store(stage(spark, docs, sf_dir))
        if previous_dir:
            previous_dir.discard()
        previous_dir = stage_dir
    return docs


def run_and_save(spark: SparkSession, sf_dir: str, output: str) -> dict[str, DataFrame]:
    """Like `run`, but save each result to `<output>/<stage>` and return them by stage name.

    Results are committed atomically and stages with existing output are skipped. An interrupted
    run therefore resumes where it stopped, and each corpus needs its own output directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    results = {}
    output_dir = Location(spark, output)
    for name, stage in STAGES:
        stage_dir = output_dir / name
        if not stage_dir.exists():
            temp_dir = output_dir / f"{name}.draft-{uuid4().hex}"
            with scratch_scope(spark):
                stage(spark, docs, sf_dir).write.parquet(temp_dir.uri)
            temp_dir.move_to(stage_dir)
        docs = results[name] = spark.read.parquet(stage_dir.uri)
    return results


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Turn a corpus into training tokens, and print how many rows each stage kept."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="the folder for the results; a stopped run resumes there"
    )
    args = parser.parse_args(arguments)
    for name, df in run_and_save(
        spark or session.start(), args.corpus, args.output
    ).items():
        print(name, df.count())


if __name__ == "__main__":
    main()
