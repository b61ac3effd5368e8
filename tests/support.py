"""Helpers shared by the tests."""

from __future__ import annotations

import json
import math
import re
import tempfile
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

# Simulate large inputs: disable automatic broadcast joins and lower partition thresholds to 32 KB.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
}

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def exact(sql: str, data_dir: str) -> pd.DataFrame:
    """Run a query over the input tables in DuckDB and return a pandas DataFrame."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).df()


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of each part file under ``folder``."""
    return {path: path.stat().st_mtime_ns for path in folder.rglob("part-*")}


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's columns, types and rows match the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        spark_types = [_SPARK_TYPES[str(sql_type)] for sql_type in expected.types]
        assert df.dtypes == list(zip(expected.columns, spark_types))
        assert_rows(df, expected.fetchall())


def assert_rows(actual: DataFrame | Iterable, expected: DataFrame | Iterable) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for doubles."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan after adaptive query execution."""
    df.collect()
    return physical_plan(df).split("== Initial Plan ==")[0]


class SparkEventLog(list):
    """Parsed entries from a Spark event log."""

    def plan_steps(self) -> Iterator[dict]:
        """Yield every node of every executed physical plan, including plans for writes."""
        nodes = [event["sparkPlanInfo"] for event in self if "sparkPlanInfo" in event]
        while nodes:
            yield (node := nodes.pop())
            nodes += node["children"]

    def most_rows_from(self, pattern: str) -> int:
        """Return the largest output row count, summed over tasks, of any matching plan node."""
        accumulator_ids = {
            metric["accumulatorId"]
            for node in self.plan_steps()
            for metric in node["metrics"]
            if re.search(pattern, node["nodeName"])
            and metric["name"] == "number of output rows"
        }
        row_counts = Counter()
        for task in self._tasks():
            for accumulator in task["Task Info"]["Accumulables"]:
                if accumulator["ID"] in accumulator_ids:
                    row_counts[accumulator["ID"]] += int(accumulator["Update"])
        return max(row_counts.values(), default=0)

    def stages_with(self, node_name: str) -> int:
        """Count the completed stages that executed the named plan node."""
        stages = [
            event for event in self if event["Event"] == "SparkListenerStageCompleted"
        ]
        scopes = (
            [rdd.get("Scope") for rdd in stage["Stage Info"]["RDD Info"]]
            for stage in stages
        )
        return sum(node_name in str(stage_scopes) for stage_scopes in scopes)

    def per_task(self, metric_group: str, metric: str) -> list[int]:
        """Return the value of the given metric for each task."""
        return [task["Task Metrics"][metric_group][metric] for task in self._tasks()]

    def _tasks(self) -> list[dict]:
        return [event for event in self if event.get("Task Metrics")]


@contextmanager
def recorded_events(spark: SparkSession, tmp_dir: Path) -> Iterator[SparkEventLog]:
    """Record Spark events within a ``with`` block. The yielded log is only populated on exit."""
    jvm, context = spark._jvm, spark._jsc.sc()
    folder = Path(tempfile.mkdtemp(dir=tmp_dir))
    events = SparkEventLog()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield events
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    with (folder / "events").open(encoding="utf-8") as log_file:
        events.extend(map(json.loads, log_file))
    (folder / "events").unlink()


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_key = [
            "double" if isinstance(value, float) else repr(value) for value in row
        ]
        doubles = [value for value in row if isinstance(value, float)]
        return exact_key, [
            (True, 0.0) if math.isnan(value) else (False, value) for value in doubles
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(value, expected) -> bool:
    if isinstance(value, float) and isinstance(expected, float):
        both_nan = math.isnan(value) and math.isnan(expected)
        return both_nan or math.isclose(value, expected, rel_tol=1e-9, abs_tol=1e-12)
    return value == expected
