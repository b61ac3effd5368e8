"""Validate rows against named rules, and compare rows that share a key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.parsing import empty_to_null
from filmstrata.operators.dedup import COPIES, deduplicate_with_counts
from filmstrata.operators.joins import join_group_summary
from filmstrata.operators.reshape import stack, union_all
from filmstrata.sources.scratch import materialize


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the non-null keys that occur more than once. Runs one job that reads only the key.

    The result is materialized so Spark knows when it is small enough to broadcast.
    """
    counts = deduplicate_with_counts(df.filter(F.col(key).isNotNull()), [key])
    return materialize(counts.filter(F.col(COPIES) > 1).select(key))


def flag_duplicate_keys(df: DataFrame, key: str, flag_column: str) -> DataFrame:
    """Add a boolean column that is true if another row has the same non-null key.

    Keys are counted and only the duplicates are joined back. A window over the key would
    shuffle every full row and send all rows of a hot key to one task.
    """
    duplicate_keys = find_duplicate_keys(df, key).withColumn(flag_column, F.lit(True))
    return join_group_summary(df, duplicate_keys, [key], "left").fillna(
        False, [flag_column]
    )


def conflicting_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the non-null keys that have conflicting rows, with the columns that differ.

    Full rows are compared only for duplicate keys.
    """
    differing_columns = _list_differing_columns(
        [name for name in df.columns if name != key]
    )
    return (
        deduplicate_with_counts(
            join_group_summary(df, find_duplicate_keys(df, key), [key], "left_semi")
        )
        .groupBy(key)
        .agg(
            F.sum(COPIES).alias("row_count"),
            F.count("*").alias("versions"),
            differing_columns.alias("differing_columns"),
        )
        .filter(F.col("versions") > 1)
    )


def diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each distinct row of two snapshots with its ``change``: kept, added or removed."""
    change = _classify_added_or_removed().otherwise("kept")
    return (
        _count_row_versions(before, after)
        .withColumn("change", change)
        .drop("rows_before", "rows_after")
    )


def find_changed_keys(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return the keys, including null, whose rows differ between two snapshots of a table.

    ``change`` is ``added``, ``removed`` or ``changed``. For a changed key, ``changed_columns``
    lists the columns that gained or lost a value. If existing values were only recombined across
    rows, it lists the columns involved. It is empty only if nothing but duplicate counts changed.
    A column missing from one snapshot is treated as null there.
    """
    value_columns = [
        name for name in dict.fromkeys([*before.columns, *after.columns]) if name != key
    ]
    totals = [F.sum(name).alias(name) for name in ("rows_before", "rows_after")]
    versions = _count_row_versions(before, after)
    changed_keys = (
        versions.filter(F.col("rows_before") != F.col("rows_after"))
        .select(key)
        .distinct()
    )
    versions = materialize(join_group_summary(versions, changed_keys, [key]))

    exploded_values = F.posexplode(
        F.array(*[F.col(name).cast("string") for name in value_columns])
    )
    column_names = F.transform(
        F.sort_array(F.collect_set("_place")), lambda i: F.lit(value_columns)[i]
    )
    value_diffs = (
        versions.select(
            key, "rows_before", "rows_after", exploded_values.alias("_place", "_value")
        )
        .groupBy(key, "_place", "_value")
        .agg(*totals)
        .filter(_classify_added_or_removed().isNotNull())
        .groupBy(key)
        .agg(F.array_join(column_names, ",").alias("_by_value"))
    )
    added_or_removed = versions.filter(_classify_added_or_removed().isNotNull())
    row_diffs = added_or_removed.groupBy(key).agg(
        _list_differing_columns(value_columns).alias("_by_row")
    )

    changed_columns = F.coalesce(F.max("_by_value"), F.max("_by_row"), F.lit("")).alias(
        "_columns"
    )
    key_summary = (
        union_all([versions, value_diffs, row_diffs])
        .groupBy(key)
        .agg(*totals, changed_columns)
    )
    return key_summary.select(
        key,
        _classify_added_or_removed().otherwise("changed").alias("change"),
        "rows_before",
        "rows_after",
        F.when(_classify_added_or_removed().isNull(), F.col("_columns")).alias(
            "changed_columns"
        ),
    )


def list_failed_rules(rules: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of rules whose failure condition holds, or null if none."""
    return empty_to_null(
        F.concat_ws(
            ",", *[F.when(is_violated, name) for name, is_violated in rules.items()]
        )
    )


def _count_row_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count each distinct row in both snapshots, as ``rows_before`` and ``rows_after``."""
    snapshots = stack({"rows_before": before, "rows_after": after}, "_state")
    counts = [
        F.count_if(F.col("_state") == state).alias(state)
        for state in ("rows_before", "rows_after")
    ]
    return snapshots.groupBy(*snapshots.columns[1:]).agg(*counts)


def _classify_added_or_removed() -> Column:
    return F.when(F.col("rows_before") == 0, "added").when(
        F.col("rows_after") == 0, "removed"
    )


def _list_differing_columns(columns: Sequence[str]) -> Column:
    """Aggregate to a comma-separated list of the columns that vary, counting null as a value."""

    def has_multiple_values(name: str) -> Column:
        is_partly_null = F.count(name).between(1, F.count("*") - 1)
        return is_partly_null | (F.min(name) != F.max(name))

    return F.concat_ws(
        ",", *[F.when(has_multiple_values(name), name) for name in columns]
    )
