"""Row-level lineage: trace each raw line of a dump to gold, or to the step that drops it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.lists import split_list
from filmstrata.functions.parsing import known, parse_field
from filmstrata.operators.joins import join_group_summary
from filmstrata.operators.reshape import union_all
from filmstrata.schemas import DATASETS, KEY
from filmstrata.sources.scratch import materialize
from filmstrata.sources.tsv_files import TAB, holds_record, is_blank

_LOCATION_COLUMNS = ["line_id", "file_name", "dataset", "line_no"]


def trace_lines(lines: DataFrame) -> DataFrame:
    """Return the source location and load outcome of each line.

    ``fate`` is blank, header, duplicate, no_key, no_partner or in_gold. For a duplicate,
    ``duplicate_of`` is the first line with the same cleaned record. ``gold_rows`` is the number of
    gold rows a line contributes to, derived from per-key counts rather than the full join.
    """
    lines = lines.filter(F.col("dataset").isin(*DATASETS))
    raw_line = F.col("raw_line")
    skipped = lines.filter(~holds_record(raw_line, KEY)).select(
        *_LOCATION_COLUMNS,
        F.when(is_blank(raw_line), "blank").otherwise("header").alias("fate"),
    )
    records = (
        lines.filter(holds_record(raw_line, KEY))
        .withColumn("fields", split_list(raw_line, TAB))
        .select(
            *_LOCATION_COLUMNS,
            known(F.get("fields", 0)).alias(KEY),
            _record_digest().alias("record"),
        )
    )
    records = materialize(records)
    distinct_records = records.groupBy("record", "dataset", KEY).agg(
        F.min("line_id").alias("first_line")
    )
    dataset_counts = [
        F.count_if(F.col("dataset") == name).alias(name) for name in DATASETS
    ]
    counts_by_key = distinct_records.groupBy(KEY).agg(*dataset_counts)

    is_duplicate = F.col("line_id") != F.col("first_line")
    match_count = F.when(F.col("dataset") == "titles", F.col("ratings")).otherwise(
        F.col("titles")
    )
    outcome = (
        F.when(is_duplicate, "duplicate")
        .when(F.isnull(KEY), "no_key")
        .when(match_count == 0, "no_partner")
        .otherwise("in_gold")
    )
    traced = join_group_summary(
        join_group_summary(records, distinct_records, ["record", "dataset", KEY]),
        counts_by_key,
        [KEY],
    ).select(
        *_LOCATION_COLUMNS,
        outcome.alias("fate"),
        F.when(is_duplicate, F.col("first_line")).alias("duplicate_of"),
        F.when(outcome == "in_gold", match_count).alias("gold_rows"),
    )
    return union_all([traced, skipped]).fillna(0, ["gold_rows"])


def _record_digest() -> Column:
    """Return the 32-byte SHA-256 hash of a line's cleaned record, to avoid shuffling title text."""

    def serialize_record(dataset: str) -> Column:
        values = []
        for index, field in enumerate(DATASETS[dataset]):
            value = parse_field(F.get("fields", index), field.dataType)
            # Adding zero normalizes -0.0 to 0.0; they compare equal but serialize differently.
            is_double = field.dataType.typeName() == "double"
            values.append((value + 0.0 if is_double else value).alias(field.name))
        return F.when(F.col("dataset") == dataset, F.to_json(F.struct(*values)))

    return F.unhex(F.sha2(F.coalesce(*map(serialize_record, DATASETS)), 256))
