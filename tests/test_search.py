"""Address formatting and search on the `tidy` fixture, with hand-computed expected results."""

import math
import re
from dataclasses import replace

import pytest

from adresar.functions.terms import Analyzer
from adresar.operators.search_rows import build_search_rows
from adresar.plans.search_tables import SearchTables
from adresar.plans.warehouse import Warehouse
from adresar.search.counting import HitCounter
from adresar.search.index import SavedIndex, counting_index, matching_index
from adresar.search.matching import match_requests, parse_requests
from adresar.sources.dataset import Dataset
from adresar.sources.location import Location
from adresar.streaming.search_rows import SearchAppender
from tests.support import QueryExecutionTracker, collect_rows

STREET_ADDRESS = "республика Адыгея, город Майкоп, улица Чкалова"

# Maps each query text to its expected hits, in order, as {id_: rank}.
EXPECTED_SEARCH_RESULTS = {
    "адыгея чкалова 65": {8: 2 / 3, 9: 2 / 3, 10: 2 / 3},
    "65 Чкалова, респ. Адыгея": {8: 2 / 3, 9: 2 / 3, 10: 2 / 3},
    "ростов нагибина 40а": {3: 2, 4: 2},
    "чкалова -65": {7: 1, 11: 1, 12: 1, 13: 1},
    "-адыгея": {15: None, 1: None, 2: None, 3: None, 4: None},
    '"майкоп чкалова" 7': {11: 1 / 3},
    '"чкалова майкоп"': {},
    "нагибина or майкоп 9": {14: 0.5, 3: 1, 4: 1},
    "октября or проспект нагибина or чкалов": {},
    "улица дом": {},
}


@pytest.fixture(scope="module")
def data(spark, tidy):
    return Dataset(spark, tidy)


@pytest.fixture(scope="module")
def tables(spark, data):
    search_tables = SearchTables(Warehouse.temporary(spark))
    search_tables.rebuild(data, data.analyzer)
    search_tables.build_postings()
    return search_tables


def requests(spark, texts):
    return spark.createDataFrame(
        list(enumerate(texts)), "request_id bigint, request_text string"
    )


def test_search_rows_contain_full_address_paths(tables):
    rows = {row["id_"]: row for row in collect_rows(tables.partitioned.read())}
    texts = {
        id_: (rows[id_]["fulladdress"], rows[id_]["geocoder_text"])
        for id_ in range(10, 16)
    }
    assert texts == {
        10: (
            f"{STREET_ADDRESS}, дом 65, квартира 5, комната 1",
            "Адыгея Майкоп Чкалова 65",
        ),
        11: (STREET_ADDRESS, "Адыгея Майкоп Чкалова 7"),
        12: (f"{STREET_ADDRESS}, дом", "Адыгея Майкоп Чкалова"),
        13: (f"{STREET_ADDRESS}, здание 12/3", "Адыгея Майкоп Чкалова 12/3"),
        14: ("республика Адыгея, город Майкоп, дом 9", "Адыгея Майкоп 9"),
        15: ("", ""),
    }
    assert rows[4]["fts"] == "дон:5 миха:6 нагибин:7 рост:3 ростов-на-дон:2 ростовск:1"
    expected_json = '{"isactive":true,"updatedate":"2021-08-01","objectid":100,"id":4}'
    assert rows[4]["record_json"] == expected_json
    assert {row["id_"]: row for row in collect_rows(tables.flat.read())} == rows


@pytest.mark.parametrize(
    "text", EXPECTED_SEARCH_RESULTS, ids=range(len(EXPECTED_SEARCH_RESULTS))
)
def test_ranked_search(tables, text):
    hits = tables.search(text).collect()
    assert [(hit.id_, hit["rank"]) for hit in hits] == list(
        EXPECTED_SEARCH_RESULTS[text].items()
    )
    assert [hit.place for hit in hits] == list(range(1, len(hits) + 1))


def test_limit_returns_top_ranked_hits(tables):
    assert [
        hit.id_ for hit in tables.search("нагибина or майкоп 9", limit=2).collect()
    ] == [14, 3]


def test_search_pushes_down_filters_and_prunes_partitions(spark, tables):
    tracker = QueryExecutionTracker(spark)
    assert tables.find("ростов нагибина").count() == 2
    plans = tracker.plans()
    assert re.search(r"PushedFilters: .*In\(lexeme, \[нагибин,рост\]\)", plans)
    assert re.search(
        r"PartitionFilters: .*= 61\).*\nPushed.*In\(objectid, \[100,12\]", plans
    )


@pytest.mark.parametrize(
    ("text", "regions", "ids"),
    [
        ("нагибина or майкоп 9", ["061", "x", 61], [3, 4]),
        ("нагибина or майкоп 9", ["1", "61"], [14, 3, 4]),
        ("нагибина", [], []),
        ("-адыгея", ["01"], [15]),
    ],
)
def test_search_filters_by_valid_region_codes(tables, text, regions, ids):
    assert [
        hit.id_ for hit in tables.search(text, limit=9, regions=regions).collect()
    ] == ids


def test_search_by_cover_density(tables):
    hits = tables.search_by_density("ростов нагибина or -адыгея -ростов").collect()
    assert [hit.id_ for hit in hits] == [3, 4, 15, 1]
    assert [hit.distance for hit in hits] == pytest.approx(
        [32.89868, 32.89868, math.inf, math.inf]
    )


def test_stale_postings_are_ignored(spark, tables):
    search_tables = SearchTables(Warehouse.temporary(spark), flat=False)
    metadata = tables.partitioned.notes()
    search_tables.partitioned.overwrite(search_tables.partitioned.read(), **metadata)
    search_tables.build_postings()
    search_tables.partitioned.append(
        tables.partitioned.read(), **metadata | {"stamp": "later"}
    )
    assert search_tables.find("нагибина").count() == 2


def test_matching_index_is_saved_once(tables):
    first = tables.matching_index()
    second = tables.matching_index()
    assert first.entries.inputFiles() == second.entries.inputFiles()


def test_appender_rejects_mismatched_analyzer(tables, data):
    with pytest.raises(ValueError, match="other stop words"):
        SearchAppender(tables, data, Analyzer())


def test_saved_index_uses_stored_analyzer_settings(spark, data, tmp_path):
    analyzer = replace(data.analyzer, all_tokens=True)
    matching_index(build_search_rows(data, analyzer), analyzer).save(
        Location(spark, tmp_path)
    )
    requests_df = requests(
        spark, ["ростов нагибина д 40а", "чкалова 12/3", "чкалова 12"]
    )
    matches_df = match_requests(requests_df, SavedIndex(Location(spark, tmp_path)))
    assert [row.id_ for row in matches_df.orderBy("request_id").collect()] == [
        4,
        13,
        None,
    ]


def test_long_requests_are_not_truncated(spark, data):
    numbers = [str(number) for number in range(1000, 3000)]
    texts = [
        " or ".join([*numbers, "нагибина"]),
        " -".join(["чкалова", *numbers, "65"]),
    ]
    texts += [
        " ".join(["чкалова"] * 5000 + ["65"]),
        " -".join(["", *numbers, "адыгея"]),
    ]
    index = counting_index(build_search_rows(data, data.analyzer), data.analyzer)
    counts_df = HitCounter(
        parse_requests(requests(spark, texts), data.analyzer), index
    ).per_query()
    assert dict(counts_df.select("request_id", "hit_count").collect()) == {
        0: 2,
        1: 4,
        2: 3,
        3: 5,
    }
