"""Convert timestamped readings into validity intervals per key (SCD Type 2 history)."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmstrata.functions.periods import time_bucket_index


def build_validity_intervals(
    readings: DataFrame,
    key: str,
    time: str,
    value: str,
    bucket_width: timedelta = timedelta(minutes=10),
    id_column: str | None = None,
) -> DataFrame:
    """Return ``valid_from``, ``valid_to`` and ``record_count`` per run of consecutive equal values.

    ``readings`` must not contain nulls. It must be unique by key and time unless ``id_column`` is
    given, in which case the row with the highest id is kept. A key's last interval is open-ended.

    To avoid sending all readings of a hot key to one task, runs are first computed per time bucket.
    Only a bucket's first and last runs can extend into another bucket, so only these (at most two
    per bucket) are sorted and merged across the whole key.
    """
    # The bucket is derived from the time, so add it as a column only after the shuffle.
    bucket = time_bucket_index(F.col(time), bucket_width)
    bucketed = readings.repartition(key, bucket).withColumn("_part", bucket)
    if id_column:
        bucketed = _deduplicate_by_max_id(bucketed, key, time, value, id_column)
    intervals = bucketed.select(
        key,
        value,
        "_part",
        F.col(time).alias("valid_from"),
        F.lit(None).cast(readings.schema[time].dataType).alias("valid_to"),
        F.lit(1).alias("record_count"),
    )
    runs = _merge_adjacent_intervals(intervals, key, value)
    is_interior = ~F.col("_is_first") & F.col("valid_to").isNotNull()
    regrouped = runs.withColumn("_part", F.when(is_interior, F.col("_part")))
    merged = _merge_adjacent_intervals(regrouped, key, value)
    return merged.select(key, "valid_from", "valid_to", value, "record_count")


def _deduplicate_by_max_id(
    bucketed: DataFrame, key: str, time: str, value: str, id_column: str
) -> DataFrame:
    """Keep the highest-id reading per key and time, reusing the interval merge's shuffle and sort.

    As with ``max_by``, the value is null if all ids for that key and time are null.
    """
    window = Window.partitionBy(key, "_part").orderBy(time, id_column)
    flagged = bucketed.withColumn(
        "_outdone", F.lead(time).over(window).eqNullSafe(F.col(time))
    )
    return flagged.filter(~F.col("_outdone")).withColumn(
        value, F.when(F.isnotnull(id_column), F.col(value))
    )


def _merge_adjacent_intervals(intervals: DataFrame, key: str, value: str) -> DataFrame:
    """Merge each open-ended interval with the next in its key and bucket if their values match.

    If the values differ, the interval is closed at the start of the next one.
    """
    window = Window.partitionBy(key, "_part").orderBy("valid_from")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    annotated = intervals.withColumns(
        {
            "_next_from": F.lead("valid_from").over(window),
            "_next_value": F.lead(value).over(window),
            "_part_from": F.min("valid_from").over(cumulative_window),
            "_records": F.sum("record_count").over(cumulative_window),
        }
    )
    merges_with_next = F.isnull("valid_to") & F.col("_next_value").eqNullSafe(
        F.col(value)
    )

    # Keep only the last interval of each run. The run starts at the previous run's _next_from.
    run_start = F.lag("_next_from").over(window)
    return annotated.filter(~merges_with_next).select(
        key,
        value,
        "_part",
        run_start.isNull().alias("_is_first"),
        F.coalesce(run_start, "_part_from").alias("valid_from"),
        F.coalesce("valid_to", "_next_from").alias("valid_to"),
        (F.col("_records") - F.lag("_records", default=0).over(window)).alias(
            "record_count"
        ),
    )
