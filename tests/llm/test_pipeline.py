"""Tests for the pipeline and operators with injected defects, edge cases and extra columns."""

from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from adresar.llm import bpe, queries
from adresar.llm.fingerprints import compute_fingerprint, with_class_ids
from adresar.llm.licenses import scan_licenses
from adresar.llm.sharding import shuffle_into_shards
from adresar.llm.substring_dedup import remove_repeats
from adresar.sources.scratch import materialize
from tests.llm.made_up import EDGE_CASE_TEXTS, TextGenerator, create_df, write_corpus
from tests.support import collect_rows

INTERNAL_COLUMN_NAMES = (
    "doc _doc _Fact _value _bucket key place line tokens first chunk count"
)
EXTRA_COLUMNS = dict.fromkeys(
    [*INTERNAL_COLUMN_NAMES.split(), "score", "fingerprint", "a.b"], "mine"
)


def add_extra_columns(docs):
    return docs.select(
        "*", *(lit(value).alias(name) for name, value in EXTRA_COLUMNS.items())
    )


def with_fingerprint_classes(docs):
    return with_class_ids(docs.withColumn("fingerprint", compute_fingerprint("text")))


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write a corpus with injected defects and return its path and the expected texts by ID."""
    generator = TextGenerator(1)
    clean_texts = {n: generator.text() for n in range(200) if n % 5}
    benchmark_item = generator.line(25)
    long_text = generator.line(5000)
    unique_line = generator.line()
    dirty_texts = {n: generator.insulting() for n in range(0, 200, 5)} | {
        200: long_text,
        201: f"{long_text} and two",
        202: f"{unique_line}\n{generator.misspelt(clean_texts[1].splitlines()[0])}",
        203: f"{generator.line()} {benchmark_item}",
        204: None,
        205: clean_texts[2],
    }
    corpus_dir = write_corpus(
        tmp_path_factory.mktemp("planted"),
        documents=(clean_texts | dirty_texts).items(),
        labels=[(n, int(n % 5 == 0)) for n in range(180)],
        benchmark=[(0, benchmark_item)],
    )
    return corpus_dir, clean_texts | {200: long_text, 202: unique_line, 204: ""}


def test_pipeline_keeps_only_clean_texts(spark, planted):
    corpus_dir, expected = planted
    decoded_text = bpe.decode("token_ids", queries.load_default_vocabulary(spark)).cast(
        "string"
    )
    actual = collect_rows(
        corpus_pipeline.run(spark, corpus_dir).withColumn("text", decoded_text)
    )
    assert {row["doc_id"]: row["text"] for row in actual} == expected
    assert all(
        row["decoded_sha256"] == sha256(row["text"].encode()).hexdigest()
        for row in actual
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    def run_pipeline(**conditions):
        stages = [
            (
                name,
                lambda spark, docs, corpus_dir, condition=condition: docs.filter(
                    condition
                ),
            )
            for name, condition in conditions.items()
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        corpus_pipeline.main([str(tmp_path), f"{tmp_path}/out"], spark)

    write_corpus(tmp_path, documents=[(doc_id, "text") for doc_id in range(10)])
    failing_condition = "assert_true(doc_id < 0, 'stopped') IS NULL"
    with pytest.raises(Exception, match="stopped"):
        run_pipeline(even="doc_id % 2 = 0", low=failing_condition)
    run_pipeline(even=failing_condition, low="doc_id < 5")
    assert capsys.readouterr().out.splitlines() == ["even 5", "low 3"]


def test_stages_handle_edge_case_rows_and_column_name_collisions(spark, planted):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), *[(9, "twice\ntwice")] * 2]
    docs = input_df = add_extra_columns(create_df(spark, rows))
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, planted[0]))
        assert docs.dtypes == input_df.dtypes
    actual = collect_rows(docs.orderBy("doc_id"))
    assert [row["doc_id"] for row in actual] == [None, 0, 3, 4, 5, 6, 9, 9]
    assert all(EXTRA_COLUMNS.items() <= row.items() for row in actual)
    assert (actual[-1]["text"], actual[-1]["n_chars"]) == ("twice", 5)
    assert encode(spark, docs, planted[0]).count() == len(actual)


@pytest.mark.parametrize(
    ("operator", "replaced"),
    [
        (lambda docs: shuffle_into_shards(docs, 3), None),
        (with_fingerprint_classes, "fingerprint"),
        (scan_licenses, "score"),
        (remove_repeats, None),
    ],
)
def test_other_operators_preserve_rows_and_passthrough_columns(
    spark, operator, replaced
):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, None), *[(9, "twice")] * 2]
    actual = collect_rows(operator(add_extra_columns(create_df(spark, rows))))
    assert sorted(map(repr, rows)) == sorted(
        repr((row["doc_id"], row["text"])) for row in actual
    )
    assert all(
        (row[name] == "mine") == (name != replaced)
        for row in actual
        for name in EXTRA_COLUMNS
    )
