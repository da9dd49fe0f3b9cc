"""Queries matching a whole street or a common house number shuffle aggregates, not entries."""

import pytest
from pyspark.sql.functions import expr, lit, posexplode

from adresar.functions.terms import Analyzer
from adresar.operators.joins import split_by_key_frequency
from adresar.search import counting, spelling
from adresar.search.index import counting_index, matching_index
from adresar.search.matching import (
    find_best_matches,
    compute_daily_accuracy,
    parse_requests,
)
from adresar.search.partial import find_partial_matches
from adresar.sources.scratch import ScratchFolder, materialize
from tests.support import configured, collect_stage_metrics

NUM_HOUSES = 3000
ANALYZER = Analyzer(stemming=False)


def make_houses_df(spark):
    """Build houses on one street in two regions. The first ten have a gap between street terms."""
    return spark.range(0, NUM_HOUSES, numPartitions=1).selectExpr(
        "id AS id_",
        "id AS objectid",
        "id % 3 = 0 AS isactive",
        "string(7 + id % 2) AS regioncode",
        *(f"'' AS {name}" for name in ("fulladdress", "geocoder_text", "record_json")),
        "split(concat(if(id < 10, 'дон  мир ', 'дон мир '), id), ' ') AS terms",
    )


@pytest.fixture(scope="module")
def counted(spark):
    return counting_index(make_houses_df(spark), ANALYZER).save(ScratchFolder(spark))


@pytest.fixture(scope="module")
def matched(spark):
    return matching_index(make_houses_df(spark), ANALYZER).save(ScratchFolder(spark))


def make_search_requests(spark, *texts):
    request_columns = posexplode(lit(list(texts))).alias("request_id", "request_text")
    return parse_requests(spark.range(1).select(request_columns), ANALYZER)


def collect_with_shuffle_counts(spark, build_query):
    """Return sorted rows and per-stage shuffle record counts, with auto-broadcast disabled."""
    rows = []
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        stages = collect_stage_metrics(
            spark, lambda: rows.extend(build_query().collect())
        )
    return sorted(rows), [stage.shuffleWriteRecords() for stage in stages]


def test_counting_does_not_shuffle_street_entries(spark, counted):
    counter = counting.HitCounter(
        make_search_requests(spark, "дон", '"дон мир"', "мир -6", "мир or 7"), counted
    )
    columns = "request_id", "hit_count", "active_hit_count"
    rows, shuffle_counts = collect_with_shuffle_counts(
        spark, lambda: counter.per_query().select(*columns)
    )
    assert rows == [(0, 3000, 1000), (1, 2990, 996), (2, 2999, 999), (3, 3000, 1000)]
    assert max(shuffle_counts) < 100


def test_best_match_does_not_shuffle_street_entries(spark, matched):
    parsed_df = make_search_requests(
        spark, "дон", "дон мир", 'мир -"дон мир"', "мир 77"
    )
    columns = "request_id", "id_", "rank"
    rows, shuffle_counts = collect_with_shuffle_counts(
        spark, lambda: find_best_matches(parsed_df, matched).select(*columns)
    )
    assert rows == [(0, 0, 1.0), (1, 10, 0.5), (2, 0, 1.0), (3, 77, 0.5)]
    assert max(shuffle_counts) < 100


def test_number_only_query_does_not_shuffle_all_matching_houses(spark):
    terms = expr("array(translate(string(id_), '0123456789', 'абвгдежзик'), '7')")
    index = matching_index(make_houses_df(spark).withColumn("terms", terms), ANALYZER)
    index = index.save(ScratchFolder(spark))
    rows, shuffle_counts = collect_with_shuffle_counts(
        spark,
        lambda: find_best_matches(make_search_requests(spark, "7"), index).select(
            "id_"
        ),
    )
    assert rows == [(0,)] and max(shuffle_counts) < 100
    assert (
        find_best_matches(make_search_requests(spark, "7 -а -б"), index).first().id_
        == 2
    )


def test_correction_join_shuffles_only_misspelled_words(spark):
    parsed_df = make_search_requests(spark, "дон мирр", *["дон мир вал 7"] * 50)
    corrections_df = spark.sql("SELECT 'мирр' AS lexeme, 'мир' AS correction")
    columns = "request_id", "corrected_count", "query.lexemes"
    rows, shuffle_counts = collect_with_shuffle_counts(
        spark,
        lambda: spelling.apply_corrections(parsed_df, corrections_df).select(*columns),
    )
    assert rows[:2] == [(0, 1, [["дон", "мир"]]), (1, 0, [["7", "вал", "дон", "мир"]])]
    assert max(shuffle_counts) <= len(rows) == 51


def test_region_filtered_match_does_not_shuffle_street_entries(spark, matched):
    parsed_df = make_search_requests(spark, *["дон мир"] * 4)
    region = expr("string(nullif(6 + request_id, 6))")
    rows, shuffle_counts = collect_with_shuffle_counts(
        spark,
        lambda: find_best_matches(parsed_df, matched, region).select(
            "request_id", "id_"
        ),
    )
    assert rows == [(0, 10), (1, 10), (2, 11), (3, None)]
    assert max(shuffle_counts) < 100


def test_duplicate_keys_are_computed_once_for_both_splits(spark):
    keys_df = make_houses_df(spark).selectExpr("greatest(id_, 1) AS key")
    unique_df, duplicates_df = split_by_key_frequency(keys_df, ["key"], once=True)
    for split_df, expected_keys in (
        (unique_df, range(2, NUM_HOUSES)),
        (duplicates_df, [1, 1]),
    ):
        rows, shuffle_counts = collect_with_shuffle_counts(spark, split_df.dropna)
        assert rows == [(key,) for key in expected_keys] and max(shuffle_counts) < 100


def test_daily_accuracy_shuffles_only_confirmed_matches(spark):
    ids_df = spark.range(NUM_HOUSES).selectExpr("id + 1 AS request_id")
    chosen_expr = "if(request_id <= 3, 2, NULL) AS chosen_objectid"
    requests_df = materialize(
        ids_df.selectExpr("*", "timestamp_seconds(0) AS received_at", chosen_expr)
    )
    matches_df = ids_df.selectExpr("*", "request_id AS objectid", "true AS matched")
    rows, shuffle_counts = collect_with_shuffle_counts(
        spark, lambda: compute_daily_accuracy(requests_df, matches_df).drop("day")
    )
    assert rows == [(3, 1, 2, 0)] and max(shuffle_counts) < 100


def test_alternative_gains_do_not_shuffle_street_entries(spark, counted):
    parsed_df = make_search_requests(spark, '77 or "дон мир" or 7')
    rows, shuffle_counts = collect_with_shuffle_counts(
        spark, lambda: counting.count_alternative_gains(parsed_df, counted)
    )
    assert [row[2:] for row in rows] == [(1, 1, 77), (2990, 2989, 10), (1, 1, 7)]
    assert max(shuffle_counts) < 100


def test_hits_by_region_do_not_shuffle_street_entries(spark, counted):
    rows, shuffle_counts = collect_with_shuffle_counts(
        spark,
        lambda: counting.count_hits_by_region(
            make_search_requests(spark, "мир"), counted
        ),
    )
    assert (
        rows == [(0, "7", 1500, 0, 2998), (0, "8", 1500, 1, 2999)]
        and max(shuffle_counts) < 100
    )


def test_partial_match_does_not_shuffle_street_entries(spark, matched):
    parsed_df = make_search_requests(spark, "дон мир вал", "дон мир 7")
    columns = "request_id", "dropped_lexeme", "id_", "rank"
    rows, shuffle_counts = collect_with_shuffle_counts(
        spark, lambda: find_partial_matches(parsed_df, matched).select(*columns)
    )
    assert rows == [(0, "вал", 10, 0.5)] and max(shuffle_counts) < 100


def test_partial_match_with_unknown_terms_does_not_try_dropping_known_terms(
    spark, matched
):
    parsed_df = make_search_requests(
        spark, "дон мир вал ров", *(f"дон мир 7 {100_000 + n}" for n in range(20))
    )
    columns = "request_id", "dropped_lexeme", "id_"
    rows, shuffle_counts = collect_with_shuffle_counts(
        spark, lambda: find_partial_matches(parsed_df, matched).select(*columns)
    )
    assert rows == [(0, None, None), *((n + 1, str(100_000 + n), 7) for n in range(20))]
    assert max(shuffle_counts) < 100
