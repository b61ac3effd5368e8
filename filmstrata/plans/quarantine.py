"""Data quality checks that quarantine invalid raw lines and silver rows before downstream use."""

from __future__ import annotations

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from filmstrata.concurrency import run_concurrently
from filmstrata.functions.lists import split_list
from filmstrata.functions.parsing import known, empty_to_null, to_integer
from filmstrata.operators.cleaning import clean_columns
from filmstrata.operators.reshape import with_columns_no_pushdown
from filmstrata.operators.validation import list_failed_rules, flag_duplicate_keys
from filmstrata.schemas import DATASETS, KEY
from filmstrata.sources.layers import Layer, Report
from filmstrata.sources.partitions import overwrite_partitioned, read_partitioned
from filmstrata.sources.scratch import Workspace
from filmstrata.sources.tsv_files import TAB, holds_record, split_lines

REJECTED_TABLE = "rejected_lines"
LINE_STATUSES = ("skipped", "accepted", "rejected")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return lines from known datasets with a ``verdict`` and, if ``rejected``, a ``reason``.

    Blank lines and headers are ``skipped``; lines that parse without data loss are ``accepted``.
    """
    dataset = F.col("dataset")
    is_record = holds_record(F.col("raw_line"), KEY)
    rejection_reasons = [
        F.when(dataset == name, _get_rejection_reason(F.col("_fields"), schema))
        for name, schema in DATASETS.items()
    ]
    parsed = lines.filter(dataset.isin(*DATASETS)).withColumns(
        {"_is_record": is_record, "_fields": split_list(F.col("raw_line"), TAB)}
    )
    reason = F.when(F.col("_is_record"), F.coalesce(*rejection_reasons))
    status = (
        F.when(~F.col("_is_record"), "skipped")
        .when(F.isnull("reason"), "accepted")
        .otherwise("rejected")
    )
    validated = with_columns_no_pushdown(parsed, {"reason": reason})
    return validated.select(*lines.columns, "reason", status.alias("verdict"))


def count_line_statuses() -> list[Column]:
    """Return aggregate expressions that count validated lines by status."""
    return [
        F.count_if(F.col("verdict") == status).alias(f"{status}_lines")
        for status in LINE_STATUSES
    ]


def quarantine_invalid_lines(
    lines: DataFrame, accepted: Layer, quarantine: Layer
) -> Report:
    """Quarantine rejected lines with their location and reason; write accepted ones as typed tables.

    Lines are read and validated once, then staged with one partition per destination. Returns a
    report of line counts by status.
    """
    spark = lines.sparkSession
    observation = Observation()
    status = F.col("verdict")
    destination = F.when(status == "accepted", F.col("dataset")).otherwise(status)
    validated = (
        validate_lines(lines)
        .observe(observation, *count_line_statuses())
        .withColumn("verdict", destination)
    )

    with Workspace() as workspace:
        validated = workspace.store(validated, folders_by="verdict")

        def write_accepted(dataset: str) -> int:
            schema = DATASETS[dataset]
            records = split_lines(
                validated.filter(status == dataset), "raw_line", schema.names
            )
            return accepted.write(clean_columns(records, schema), dataset)

        rejected = validated.filter(status == "rejected").drop("verdict")
        write_tasks = {
            dataset: partial(write_accepted, dataset) for dataset in DATASETS
        }
        write_tasks[REJECTED_TABLE] = partial(
            quarantine.write, rejected, REJECTED_TABLE
        )
        run_concurrently(spark, write_tasks)
    return quarantine.publish_report(spark, REJECTED_TABLE, observation.get)


def validate_titles(titles: DataFrame) -> DataFrame:
    """Add ``reasons``, listing the rules each silver title row fails. Null numeric values pass."""
    has_key = empty_to_null(F.col(KEY)).isNotNull()
    rules = {
        "missing_key": ~has_key,
        "repeated_key": has_key & F.col("_repeated"),
        "bad_adult_flag": ~F.col("isadult").isin(0, 1),
        "ends_before_start": F.col("endyear") < F.col("startyear"),
        "bad_runtime": F.col("runtimeminutes") <= 0,
    }
    flagged = flag_duplicate_keys(titles, KEY, "_repeated")
    return flagged.select(*titles.columns, list_failed_rules(rules).alias("reasons"))


def quarantine_invalid_titles(
    titles: DataFrame, path: str
) -> tuple[DataFrame, DataFrame]:
    """Write each row to ``verdict=passed`` or ``verdict=quarantine`` under ``path``, in one pass.

    Returns both partitions read back from storage. Quarantined rows keep their failure reasons.
    """
    status = F.when(F.isnull("reasons"), "passed").otherwise("quarantine")
    validated = validate_titles(titles).withColumn("verdict", status)
    overwrite_partitioned(validated, path, "verdict")

    stored = read_partitioned(titles.sparkSession, path)
    passed = stored.filter(F.col("verdict") == "passed").drop("verdict", "reasons")
    return passed, stored.filter(F.col("verdict") == "quarantine").drop("verdict")


def _get_rejection_reason(fields: Column, schema: StructType) -> Column:
    numeric_fields = [
        F.get(fields, index)
        for index, field in enumerate(schema)
        if isinstance(field.dataType, NumericType)
    ]
    parse_failures = [
        known(text).isNotNull() & to_integer(text).isNull() for text in numeric_fields
    ]
    return (
        F.when(F.size(fields) != len(schema), "field_count")
        .when(known(F.get(fields, 0)).isNull(), "missing_key")
        .when(reduce(or_, parse_failures), "bad_number")
    )
