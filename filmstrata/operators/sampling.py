"""Deterministic fixed-size stratified sampling. Results depend only on the data and the seed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmstrata.operators.dedup import COPIES, deduplicate_with_counts
from filmstrata.operators.joins import join_group_summary
from filmstrata.operators.ranking import top_n_per_group
from filmstrata.sources.scratch import materialize


def sample_per_group(
    counts: DataFrame,
    by: Sequence[str],
    size: int,
    seed: int = 0,
    rank_col: str = "draw_no",
) -> DataFrame:
    """Sample up to ``size`` rows per group, uniformly and without replacement.

    ``counts`` holds distinct rows with their ``copies``. The result has one numbered row per draw.

    Each duplicate gets an exponentially distributed sort key derived from its row hash, and the
    smallest keys are selected. A row's keys are generated in ascending order (Renyi's
    representation), so only the first ``size`` are needed, regardless of its duplicate count.
    """
    columns = [name for name in counts.columns if name != COPIES]

    def append_sort_key(acc: Column, draw: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64("_row", draw), 12) + 0.5) / 2.0**52
        gap = -F.log(uniform) / (F.col(COPIES) - draw + 1)
        return F.array_append(acc, F.coalesce(F.get(acc, draw - 2), F.lit(0.0)) + gap)

    draws = F.sequence(F.lit(1), F.least(COPIES, F.lit(size)).cast("int"))
    sort_keys = F.aggregate(draws, F.array().cast("array<double>"), append_sort_key)
    hashed = counts.withColumn("_row", _row_hash(columns, seed))
    candidates = hashed.select(*columns, F.explode(sort_keys).alias("_ticket"))
    return top_n_per_group(candidates, by, [F.col("_ticket")], size, rank_col).drop(
        "_ticket"
    )


def sample_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    by: Sequence[str],
    size: int,
    seed: int = 0,
) -> DataFrame:
    """Like :func:`sample_per_group`, but sample an inner join grouped by columns of ``left``.

    Each sampled row includes ``group_rows`` and a ``weight`` that scales the sample to the group.

    The full join is never materialized. Each key's joined rows form a grid of left rows by right
    rows, and cell indices are sampled first. Each selected grid row and column is then assigned a
    row sampled without replacement from its side, which by symmetry keeps the sample uniform.
    """
    indices = materialize(_sample_join_indices(left, right, key, by, size, seed))
    sample = indices
    for side, keys, index_col in (
        (left, [*by, key], "_left"),
        (right, [key], "_right"),
    ):
        candidates = deduplicate_with_counts(
            join_group_summary(side, indices.select(*keys), keys, "left_semi")
        )
        side_sample = sample_per_group(candidates, keys, size, seed, index_col)
        sample = join_group_summary(sample, side_sample, [*keys, index_col]).drop(
            index_col
        )
    return sample.withColumn(
        "weight", F.col("group_rows") / F.least("group_rows", F.lit(size))
    )


def _sample_join_indices(
    left: DataFrame, right: DataFrame, key: str, by: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Return each draw's group, join key and dense-ranked ``_left`` and ``_right`` row indices."""
    grid_keys = [*by, key]
    pair_count = F.col("_height") * F.col("_width")
    left_counts = deduplicate_with_counts(left, grid_keys).withColumnRenamed(
        COPIES, "_height"
    )
    right_counts = deduplicate_with_counts(right, [key]).withColumnRenamed(
        COPIES, "_width"
    )
    join_counts = left_counts.join(right_counts, key).withColumn(COPIES, pair_count)
    draw_counts = deduplicate_with_counts(
        sample_per_group(join_counts, by, size, seed), [*grid_keys, "_height", "_width"]
    )

    def append_cell(acc: Column, max_index: Column) -> Column:
        # Floyd's algorithm: sample distinct indices uniformly, in one step per draw.
        index = F.pmod(F.xxhash64(_row_hash(grid_keys, seed), max_index), max_index + 1)
        return F.array_append(
            acc, F.when(F.array_contains(acc, index), max_index).otherwise(index)
        )

    steps = F.sequence(pair_count - F.col(COPIES), pair_count - 1)
    empty_array = F.array().cast("array<bigint>")
    cells = draw_counts.withColumn(
        "_cell", F.explode(F.aggregate(steps, empty_array, append_cell))
    )

    grid_window = Window.partitionBy(*grid_keys)
    right_index = F.col("_cell") % F.col("_width")
    indices = cells.select(
        *grid_keys,
        F.dense_rank()
        .over(grid_window.orderBy(F.col("_cell") - right_index))
        .alias("_left"),
        F.dense_rank().over(grid_window.orderBy(right_index)).alias("_right"),
    )
    group_counts = deduplicate_with_counts(join_counts, by, COPIES).withColumnRenamed(
        COPIES, "group_rows"
    )
    return join_group_summary(indices, group_counts, by)


def _row_hash(columns: Sequence[str], seed: int) -> Column:
    # xxhash64 skips nulls, so include null flags to distinguish their positions.
    return F.xxhash64(F.lit(seed), *columns, *[F.isnull(name) for name in columns])
