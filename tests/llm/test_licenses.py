"""Tests for license detection: exact name matches, fuzzy notice matches and their spans."""

import re

from adresar.llm import queries
from adresar.llm.licenses import LICENSE_NAMES, LicenseNotice, scan_licenses
from tests.llm import brute
from tests.llm.made_up import EDGE_CASE_TEXTS, TextGenerator, create_df, write_corpus
from tests.support import collect_rows


def run_license_scan(spark, texts, *notices):
    return collect_rows(
        scan_licenses(create_df(spark, enumerate(texts)), *notices).orderBy("doc_id")
    )


def test_detects_misspelt_notices_and_their_spans(spark):
    # These notices and their typos are synthetic.
    cases = {
        "é🙂 Released under the\nMIT  Licence.": ("mit", "under the\nMIT  Licence", 1),
        "(GNU Generl Publik License)": ("gpl", "GNU Generl Publik License", 2),
        "GNU Lesser General Public License": (
            "lgpl",
            "Lesser General Public License",
            0,
        ),
        "Licensed under CC BY-NC 4.0": ("cc-by-nc", "Licensed under CC BY-NC", 0),
        "x " * 100_000
        + "Al rights reserved": ("all-rights-reserved", "Al rights reserved", 1),
    }
    for row in run_license_scan(spark, cases):
        (best_match,) = [notice for notice in row["notices"] if notice["best"]]
        matched_text = row["text"][best_match["start"] : best_match["stop"]]
        assert (*row["licenses"], matched_text, best_match["edits"]) == cases[
            row["text"]
        ]
        assert 0.9 < row["score"] <= 1


def test_no_false_positives_on_similar_phrases_or_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "submit license plates",
        "the public lice",
        "all lights reversed",
    ]
    assert all(
        (row["notices"], row["score"]) == ([], 0)
        for row in run_license_scan(spark, texts)
    )


def test_seeds_find_all_word_ngrams_within_max_edit_distance(spark):
    generator = TextGenerator(1)
    phrase = "free to copy and share"
    texts = [
        f"ka {generator.misspelt(phrase, n % 5)} lo"[n % 4 : 30 - n % 7]
        for n in range(400)
    ]
    for row in run_license_scan(spark, texts, [LicenseNotice("free", phrase, 2)]):
        words = row["text"].split()
        ngrams = (" ".join(words[i:j]) for j in range(len(words) + 1) for i in range(j))
        min_distance = min(brute.levenshtein(ngram, phrase) for ngram in ngrams)
        actual = min((notice["edits"] for notice in row["notices"]), default=None)
        assert actual == (min_distance if min_distance <= 2 else None), row["text"]


def test_base_columns_count_all_exact_name_matches(spark, tmp_path, sample_texts):
    texts = ["MIT_license mit-LICENSE, apache license", "émit license"]
    texts += [*EDGE_CASE_TEXTS, *sample_texts.values()]
    notices_df = queries.license_notices(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )
    for row, text in zip(notices_df.orderBy("doc_id").collect(), texts, strict=True):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", brute.ascii_lower(text))
        matches = {
            pos: label
            for label, phrase, _ in LICENSE_NAMES
            for pos in range(len(words))
            if words[pos : pos + len(phrase.split())] == phrase.split()
        }
        match_bounds = min(matches, default=None), max(matches, default=None)
        assert row[1:6] == (
            len(words),
            len(matches),
            *match_bounds,
            ",".join(sorted(set(matches.values()))),
        )
        assert set(matches.values()) <= set(row.labels.split(","))
