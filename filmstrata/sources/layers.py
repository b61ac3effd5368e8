"""Storage layers: a root path with one folder per table, holding its data and job report."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filmstrata import schemas
from filmstrata.concurrency import run_concurrently
from filmstrata.sources import filesystem
from filmstrata.sources.csv_files import (
    has_line_break,
    read_csv,
    schema_from_header,
    write_csv,
)

logger = logging.getLogger(__name__)

Report = dict[str, Any]

FORMATS = ("parquet", "csv")

# Spark readers ignore files whose names start with an underscore.
_REPORT_FILE = "_report.json"
_RUN_FILE = "_run_id"
_SPLITTABLE_FILE = "_one_line_per_row"


class IncompleteTableError(RuntimeError):
    """Raised when a table is missing or its write did not complete."""


@dataclass(frozen=True)
class Layer:
    """Tables stored under ``root`` as Parquet or as CSV with a header.

    ``options`` are passed to Spark's reader and writer, for example to set compression. CSV files
    are splittable if no value contains a line break. The layer records this in a marker file for
    tables it writes; set ``multiLine=false`` to declare it for tables from other producers.
    """

    root: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.format not in FORMATS:
            raise ValueError(f"format must be one of {FORMATS}, not {self.format!r}")

    def path(self, table: str) -> str:
        """Return the path of the table's folder."""
        return filesystem.join(self.root, table)

    def write(self, df: DataFrame, table: str) -> int:
        """Overwrite a single table and return the number of rows written."""
        path = self.path(table)
        observation = Observation()
        row_count = F.count("*").alias("rows")
        if self.format == "csv":
            multiline_count = F.count_if(has_line_break(df)).alias("multi_line_rows")
            write_csv(
                df.observe(observation, row_count, multiline_count),
                path,
                **self.options,
            )
            if not observation.get["multi_line_rows"]:
                filesystem.write_text(
                    df.sparkSession, filesystem.join(path, _SPLITTABLE_FILE), ""
                )
        else:
            df.observe(observation, row_count).write.mode("overwrite").options(
                **self.options
            ).parquet(path)
        return observation.get["rows"]

    def write_all(
        self, spark: SparkSession, tables: Mapping[str, DataFrame]
    ) -> dict[str, int]:
        """Overwrite multiple tables concurrently and return the row count for each."""
        write_tasks = {
            name: partial(self.write, df, name) for name, df in tables.items()
        }
        return run_concurrently(spark, write_tasks)

    def is_complete(self, spark: SparkSession, table: str) -> bool:
        """Return whether the table exists and its write completed."""
        return filesystem.is_complete(spark, self.path(table))

    def read(
        self, spark: SparkSession, table: str, schema: StructType | None = None
    ) -> DataFrame:
        """Read a complete table. Without a schema, CSV columns take gold schema types by name."""
        path = self.path(table)
        if not self.is_complete(spark, table):
            raise IncompleteTableError(f"no complete table at {path}")
        if self.format == "csv":
            schema = schema or schema_from_header(
                spark, path, schemas.GOLD, **self.options
            )
            is_splittable = filesystem.exists(
                spark, filesystem.join(path, _SPLITTABLE_FILE)
            )
            return read_csv(
                spark, path, schema, **{"multiLine": not is_splittable, **self.options}
            )
        return spark.read.load(path, format="parquet", schema=schema, **self.options)

    def publish_report(self, spark: SparkSession, table: str, report: Report) -> Report:
        """Log a report and save it in the table's folder. Overwriting the table deletes it."""
        report_json = json.dumps(report, indent=2)
        logger.info("%s: %s", self.path(table), report_json)
        filesystem.write_text(
            spark, filesystem.join(self.path(table), _REPORT_FILE), report_json
        )
        return report

    def report(self, spark: SparkSession, table: str) -> Report:
        """Read the report published with the table."""
        path = filesystem.join(self.path(table), _REPORT_FILE)
        return json.loads(filesystem.read_text(spark, path))

    def mark_finished(self, spark: SparkSession, table: str, run_id: str) -> None:
        """Record the ID of the run that wrote the table. Overwriting the table clears it."""
        filesystem.write_text(
            spark, filesystem.join(self.path(table), _RUN_FILE), run_id
        )

    def finished_by(self, spark: SparkSession, table: str) -> str | None:
        """Return the table's run ID, or None if it is incomplete or no ID was recorded."""
        path = filesystem.join(self.path(table), _RUN_FILE)
        if self.is_complete(spark, table) and filesystem.exists(spark, path):
            return filesystem.read_text(spark, path)
        return None
