"""Helpers for reading test tables and comparing results."""

import os
import re
from collections import Counter
from contextlib import contextmanager
from functools import cache
from itertools import takewhile

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from adresar.sources.dataset import SCHEMAS


def get_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@cache
def read_tables(folder):
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in SCHEMAS
    }


def run_sql(statement, folder):
    """Run a DuckDB statement against a dataset and return its column names and rows (as dicts)."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        result = connection.sql(statement)
        return result.columns, [
            dict(zip(result.columns, row)) for row in result.fetchall()
        ]


def collect_rows(df):
    return df.toArrow().to_pylist()


def assert_same_rows(result, expected):
    """Assert that a DataFrame or Arrow table matches the expected dicts, ignoring row order.

    Missing keys are treated as null.
    """
    table = result.toArrow() if isinstance(result, DataFrame) else result

    def count_occurrences(rows):
        return Counter(
            tuple(row.get(name) for name in table.column_names) for row in rows
        )

    actual_counts = count_occurrences(table.to_pylist())
    expected_counts = count_occurrences(expected)
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not extra and not missing, (
        f"of {expected_counts.total()} rows with {table.column_names}\n"
        f"{len(extra)} surplus: {sorted(extra, key=repr)[:3]}\n"
        f"{len(missing)} missing: {sorted(missing, key=repr)[:3]}"
    )


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def get_final_plan(df):
    """Run a query and return its final adaptive query execution (AQE) plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


def collect_stage_metrics(spark, action):
    """Run an action and return the metrics for its stages, newest first."""
    sc = spark.sparkContext

    def list_stages():
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        no_quantiles = sc._gateway.new_array(spark._jvm.double, 0)
        return (
            sc._jsc.sc().statusStore().stageList(None, False, False, no_quantiles, None)
        )

    previous_stages = list_stages()
    last_stage_id = (
        previous_stages.head().stageId() if previous_stages.nonEmpty() else -1
    )
    action()
    stages_newest_first = list_stages().toIndexedSeq()
    stages = map(stages_newest_first.apply, range(stages_newest_first.size()))
    return list(takewhile(lambda stage: stage.stageId() > last_stage_id, stages))


def measure_shuffle_bytes(spark, action):
    return sum(
        stage.shuffleWriteBytes() for stage in collect_stage_metrics(spark, action)
    )


class QueryExecutionTracker:
    """Track the queries that a Spark session executes after this tracker is created."""

    def __init__(self, spark):
        self._spark = spark
        self._store = spark._jsparkSession.sharedState().statusStore()
        self._first = self._last() + 1

    def _last(self):
        self._spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = self._store.executionsList()
        return executions.last().executionId() if executions.nonEmpty() else -1

    def _each(self):
        num_executions = self._last() + 1 - self._first
        executions = self._store.executionsList().takeRight(num_executions)
        return [executions.apply(i) for i in range(executions.size())]

    def plans(self):
        # An update that arrives after a query has ended leaves an entry without a plan.
        return "".join(
            execution.physicalPlanDescription() or "" for execution in self._each()
        )

    def most_rows_joined(self):
        """Return the maximum output row count of any single join."""
        row_counts = [0]
        for execution_id in (execution.executionId() for execution in self._each()):
            graph = self._store.planGraph(execution_id).makeDotFile(
                self._store.executionMetrics(execution_id)
            )
            for label in re.findall(r'label="([^"]*Join[^"]*)"', graph):
                row_counts += re.findall(
                    r"number of output rows: (\d+)", label.replace(",", "")
                )
        return max(map(int, row_counts))
