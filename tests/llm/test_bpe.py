"""Tests for chunked byte-pair encoding, using unchunked tiktoken output as the reference."""

import sys
from hashlib import sha256

import pyarrow as pa
import pytest
import regex
import tiktoken

from adresar.llm import bpe, queries
from tests.llm.made_up import EDGE_CASE_TEXTS, TextGenerator, create_df
from tests.support import collect_rows


@pytest.fixture(scope="module")
def vocabulary(spark):
    return queries.load_default_vocabulary(spark)


def make_reference_encoder(vocabulary):
    settings = {"pat_str": vocabulary.pattern, "mergeable_ranks": vocabulary.ranks}
    return tiktoken.Encoding("test", special_tokens={}, **settings).encode_ordinary


def test_merges_apply_lowest_rank_leftmost_first_within_pre_tokens(spark):
    merges = {b"bc": 256, b"aa": 257, b"ab": 258, b"c ": 259}
    vocabulary = bpe.Vocabulary({bytes([byte]): byte for byte in range(256)} | merges)
    (row,) = bpe.encode(create_df(spark, [(1, "abc aaa")]), vocabulary).collect()
    assert row.token_ids == [97, 256, 32, 257, 97]
    with pytest.raises(ValueError, match="each single byte"):
        bpe.Vocabulary(merges)


@pytest.mark.parametrize(("chunk", "overlap"), [(4, 4), (7, 6), (40, 12), (32768, 256)])
def test_chunked_encoding_matches_tiktoken_and_round_trips(
    spark, vocabulary, chunk, overlap
):
    generator = TextGenerator(chunk)
    fragments = [
        "'ll",
        "'s",
        "'",
        "l",
        " ",
        "  ",
        "\n",
        "12",
        "é",
        "🙂",
        "word",
        "...",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(generator.choices(fragments, k=80)) for _ in range(40)),
    ]
    texts += [
        generator.line(chunk),
        "🙂a" * chunk,
        "x" * 3 * chunk + " y",
        " " * (2 * chunk + 1) + "z",
    ]
    rows = [*enumerate(texts), *[(None, texts[-4])] * 2]
    encoded_df = bpe.encode(create_df(spark, rows), vocabulary, chunk, overlap)
    actual = collect_rows(
        encoded_df.withColumn("bytes", bpe.decode("token_ids", vocabulary))
    )
    reference_encode = make_reference_encoder(vocabulary)
    expected = [
        (doc_id, reference_encode(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert sorted((tuple(row.values()) for row in actual), key=repr) == sorted(
        expected, key=repr
    )


def test_all_assigned_unicode_characters_match_tiktoken(spark, vocabulary):
    assigned_chars = regex.findall(
        r"[^\p{Cn}\p{Co}\p{Cs}]", "".join(map(chr, range(sys.maxunicode)))
    )
    # The contraction is split off after a letter or digit, but not after a symbol or punctuation.
    texts = ["'s".join(assigned_chars[start::8]) for start in range(8)]
    actual = dict(bpe.encode(create_df(spark, enumerate(texts)), vocabulary).collect())
    reference_encode = make_reference_encoder(vocabulary)
    assert [
        doc_id
        for doc_id, text in enumerate(texts)
        if actual[doc_id] != reference_encode(text)
    ] == []


def test_decode_returns_raw_bytes_or_null(spark, vocabulary):
    lead_byte_id = vocabulary.ranks[b"\xc3"]
    ids_df = spark.createDataFrame(
        [([lead_byte_id],), ([],), (None,), ([-1],), ([None],)], "ids array<int>"
    )
    decoded = ids_df.coalesce(1).select(bpe.decode("ids", vocabulary)).collect()
    assert [value for (value,) in decoded] == [b"\xc3", b"", None, None, None]


def test_sample_corpus_encoding_matches_tiktoken(
    spark, vocabulary, sample, sample_texts
):
    reference_encode = make_reference_encoder(vocabulary)
    expected = []
    for doc_id, text in sample_texts.items():
        ids = reference_encode(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert sorted(queries.token_digests(spark, sample).collect()) == sorted(expected)


def test_python_splitter_only_processes_overlaps_for_typical_text(vocabulary):
    text = TextGenerator(0).line(4000)
    split_inputs = []

    def split_spy(part):
        split_inputs.append(part)
        return regex.findall(vocabulary.pattern, part)

    ids = bpe._Encoder(vocabulary, split_spy)(pa.array([text]), pa.array([""]))
    assert (
        ids.to_pylist() == [make_reference_encoder(vocabulary)(text)]
        and split_inputs == text.split()[:1]
    )
    boundaries = bpe._find_overlap_boundaries(
        text, split_spy, vocabulary.pattern, 20_000, 256
    )
    assert sum(map(len, split_inputs)) < 600
    assert boundaries == bpe._find_overlap_boundaries(
        text, split_spy, "another pattern", 20_000, 256
    )


def test_encodes_over_a_million_consecutive_spaces(vocabulary):
    text = "a" + " " * 1_100_000
    encode = bpe._Encoder(vocabulary, bpe.make_splitter(vocabulary.pattern))
    (ids,) = encode(pa.array([text]), pa.array([" b c"])).to_pylist()
    tokens_by_id = {rank: token for token, rank in vocabulary.ranks.items()}
    assert b"".join(map(tokens_by_id.get, ids)) == text.encode()


@pytest.mark.parametrize("pattern", [bpe.SPLIT_PATTERN, r"\S+ ?|\s"])
def test_batched_texts_are_encoded_independently(vocabulary, monkeypatch, pattern):
    monkeypatch.setattr(bpe, "_BATCH_BYTES", 20_000)
    vocabulary = bpe.Vocabulary(vocabulary.ranks, pattern)
    generator = TextGenerator(0)
    chars = [*"    \n\t\x1c\x85\u00a0\u2003\u3000'sa1é—«あ"]
    texts = [
        "".join(generator.choices(chars, k=generator.randrange(8))) for _ in range(5000)
    ] + [""] * 999
    encode = bpe._Encoder(vocabulary, bpe.make_splitter(pattern))
    batches = list(bpe._rebatch_by_size(pa.table({"text": texts}).to_batches(200)))
    actual = (
        encode(batch["text"], pa.repeat("", len(batch))).to_pylist()
        for batch in batches
    )
    assert len(batches) > 9 and sum(actual, []) == list(
        map(make_reference_encoder(vocabulary), texts)
    )
