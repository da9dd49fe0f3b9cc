"""Tests for shuffle volume when comparing and reading stored tables."""

import pytest

from adresar.operators.copies import count_row_occurrences
from adresar.plans.merging import with_change_status
from adresar.sources.scratch import ScratchFolder
from adresar.sources.table import Table
from tests.support import configured, measure_shuffle_bytes


@pytest.fixture
def wide(spark):
    """Yield 1,000 rows with 1 KB of hash text each, with auto-broadcast disabled."""
    text_expr = "array_join(transform(sequence(1, 16), n -> sha2(concat(n, ' ', id), 0)), '') AS text"
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield spark.range(1000).selectExpr("id AS id_", text_expr)


def test_unchanged_rows_are_not_shuffled(spark, wide):
    table = Table(ScratchFolder(spark), "id_ bigint, text string", key="id_")
    table.append(wide)
    changes_df = spark.range(998, 1001).selectExpr("id AS id_", "'other' AS text")
    table.replace_keys(changes_df, changes_df)

    def assert_change_statuses():
        outcomes = sorted(
            row.outcome for row in with_change_status(table.read(), wide).collect()
        )
        assert outcomes == ["changed"] * 2 + ["new"] + ["same"] * 998

    assert measure_shuffle_bytes(spark, assert_change_statuses) < 200_000


def test_rows_occurring_once_per_table_are_not_shuffled(spark, wide):
    tables = {
        "a": wide.filter("id_ != 0"),
        "b": wide.filter("id_ != 1").union(wide.filter("id_ = 2")),
    }

    def assert_occurrence_counts():
        actual = sorted(
            (row.id_, row.a, row.b) for row in count_row_occurrences(tables).collect()
        )
        assert actual == [
            (0, 0, 1),
            (1, 1, 0),
            (2, 1, 2),
            *((n, 1, 1) for n in range(3, 1000)),
        ]

    assert measure_shuffle_bytes(spark, assert_occurrence_counts) < 200_000
