"""Tests for tokenization, stemming, term vectors and query syntax."""

import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import array, lit, split

from adresar.functions.query_syntax import parse_query
from adresar.functions.ranking import cover_density_distance, cover_rank
from adresar.functions.stemmer import stem
from adresar.functions.terms import Analyzer, format_term_vector
from adresar.functions.tokens import tokenize_with_kinds
from adresar.sources import word_lists
from tests.brute import text as brute

ANALYZER = Analyzer(frozenset("а на я ул улица д линия р-н".split()))

# (input text, standard vector, all_tokens vector or None if it equals the standard one).
TSVECTOR_CASES = [
    ("Ростов-на-Дону", "дон:4 рост:2 ростов-на-дон:1", None),
    ("ул. Чкалова, д.65", "65:4 чкалов:2", None),
    ("40а", "", "40а:1"),
    ("40 а", "40:1", None),
    ("12/3", "", "12/3:1"),
    ("10-12", "-12:2 10:1", None),
    ("1-я Линия", "1:1", None),
    ("IKEA Садовая", "садов:1", "ikea:1 садов:2"),
    ("р-н Зелёная", "зелен:4 н:3 р:2", None),
    ("на улице", "улиц:2", None),
    ("7 мира 7", "7:1,3 мир:2", None),
    (None, "", None),
]


def evaluate(spark, expression, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [value for (value,) in df.select(expression).collect()]


def test_term_vectors_of_typical_addresses(spark):
    texts, standard_vectors, extended_vectors = zip(*TSVECTOR_CASES)
    all_tokens_analyzer = replace(ANALYZER, all_tokens=True)
    assert evaluate(spark, format_term_vector(ANALYZER.terms("text")), texts) == list(
        standard_vectors
    )
    assert evaluate(
        spark, format_term_vector(all_tokens_analyzer.terms("text")), texts
    ) == [
        extended or standard
        for extended, standard in zip(extended_vectors, standard_vectors)
    ]


def test_known_stems(spark):
    stems = {
        "ростов": "рост",
        "ростовская": "ростовск",
        "михаила": "миха",
        "адыгея": "адыге",
        "чкалов": "чкал",
        "весенняя": "весен",
        "юности": "юност",
        "промышленности": "промышлен",
        "важнейшими": "важн",
        "валявшись": "валя",
        "зелёная": "зелен",
        "7а": "7а",
    }
    assert evaluate(spark, stem("text"), stems) == list(stems.values())


def test_stemmer_matches_reference_on_combined_suffixes(spark):
    suffix_classes = (
        brute.GERUND,
        brute.REFLEXIVE,
        brute.ADJECTIVE,
        brute.PARTICIPLE,
        brute.VERB,
    )
    suffixes = " ".join(
        group for pair in (*suffix_classes, brute.NOUN) for group in pair
    ).split()
    suffixes += ["ост", "ость", "ейш", "ейше", "нн", "н", "а", "я", "ся"] * 8
    rng = random.Random(0)
    roots = ["", "", "к", "а", "ак", "ока", "окол", "стр", "по-к", "7"]
    words = [
        rng.choice(roots) + "".join(rng.choices(suffixes, k=rng.randint(1, 4)))
        for _ in range(40_000)
    ]
    assert evaluate(spark, stem("text"), words) == [brute.stem(word) for word in words]


def test_tokenizer_matches_reference_on_random_text(spark):
    rng = random.Random(0)
    alphabet = "аЯёzZéİΣß07٣--+./ ,'\u0301\u00a0\n📦"
    texts = ["".join(rng.choices(alphabet, k=10)) for _ in range(5000)]
    actual = evaluate(spark, tokenize_with_kinds("text"), texts)
    assert [list(map(tuple, tokens)) for tokens in actual] == list(
        map(brute.tokens, texts)
    )


def test_analyzer_does_not_truncate_long_texts(spark):
    texts = [
        "мира 7 " * 30_000 + "последняя",
        "-".join(["дону"] * 20_000),
        "1/" * 20_000 + "2 3",
    ]
    expected = [
        brute.format_tsvector(brute.analyse(text, ANALYZER.stop_words))
        for text in texts
    ]
    assert (
        evaluate(spark, format_term_vector(ANALYZER.terms("text")), texts) == expected
    )


def test_equivalent_texts_parse_to_equal_queries(spark):
    texts = ["ул. Чкалова 65 -5 -7", '-7 65,"чкаловой" -5 ЧКАЛОВА', "чкалова 65 5 -7"]
    original, equivalent, different = evaluate(
        spark, parse_query("text", ANALYZER), texts
    )
    assert original == equivalent != different


def test_cover_rank_uses_narrowest_window_for_repeated_terms(spark):
    ranks = cover_rank(split("text", " "), lit(["a", "b"]))
    assert evaluate(spark, ranks, ["a b", "b x x a", "a x x b x a", "a a  b"]) == [
        0.5,
        1.5,
        1,
        1,
    ]


def test_density_distance_sums_covers_and_discounts_repeated_terms(spark):
    alternatives = array(lit(["a"]), lit(["b"]))
    distances = cover_density_distance(split("text", " "), alternatives)
    expected = pytest.approx([16.4493, 16.4493 / 2, 16.4493 / 1.25], abs=1e-3)
    assert evaluate(spark, distances, ["x a", "a x b", "a x a"]) == expected


def test_word_lists_are_trimmed_and_named_after_source_file(spark, tmp_path):
    (tmp_path / "types.txt").write_bytes("\ufeffУл\r\n\r\n область\t\nул".encode())
    stop_list_df = word_lists.build_stop_list(
        word_lists.read_word_lists(spark, [str(tmp_path)])
    )
    assert sorted(map(tuple, stop_list_df.collect())) == [
        ("область", 1, "types"),
        ("ул", 2, "types"),
    ]


def test_default_stop_list_has_common_words_and_type_words(spark):
    types_df = spark.createDataFrame(
        [("Дом", "д."), ("Тропа", None)], "name string, shortname string"
    )
    analyzer = word_lists.build_analyzer(word_lists.build_default_word_lists(types_df))
    assert {"на", "дом", "д", "тропа"} <= analyzer.stop_words
    assert Analyzer.from_settings(analyzer.settings()) == analyzer


def test_stop_words_support_special_characters(spark):
    analyzer = Analyzer(frozenset({"д'арк", "\\", "${env:x}", '"', "дом"}))
    assert spark.range(1).select(analyzer.terms(lit("дом 7"))).first()[0] == ["", "7"]


def test_long_stop_list_is_not_truncated(spark):
    analyzer = word_lists.build_analyzer(
        spark.range(100_001).selectExpr("string(id) AS line")
    )
    (terms,) = spark.range(1).select(analyzer.terms(lit("0 100000 100001"))).first()
    assert terms == ["", "", "100001"]
