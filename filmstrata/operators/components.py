"""Compute connected components of keys linked transitively by shared attributes."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.operators.joins import join_group_summary
from filmstrata.sources.scratch import Workspace, materialize

_NATURAL_ORDER_PASSES = 3


def build_edges_by_attributes(
    df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Build edges (``a``, ``b``) connecting all keys with the same values in ``attributes``.

    Each key is linked only to its group's minimum key, so n keys yield n - 1 edges, not all pairs.
    """
    multi_key_groups = (
        df.groupBy(*attributes)
        .agg(F.min(key).alias("a"), F.max(key).alias("_greatest"))
        .filter(F.col("a") != F.col("_greatest"))
    )
    edges = join_group_summary(df, multi_key_groups, attributes).select(
        "a", F.col(key).alias("b")
    )
    return edges.filter(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its component's minimum node (``group_key``) and ``group_size``."""
    labels = component_labels(edges)
    components = labels.groupBy("label").agg(
        F.min("node").alias("group_key"), F.count("*").alias("group_size")
    )
    return join_group_summary(labels, components, ["label"]).drop("label")


def component_labels(edges: DataFrame, edges_per_task: int = 50_000) -> DataFrame:
    """Map each ``node`` in the edges (``a``, ``b``) to a ``label``, its component's representative.

    The graph is contracted until no edges remain. Each pass labels every node with the minimum
    node in its neighbourhood and drops edges whose endpoints share a label. The first passes use
    natural ordering, which contracts a star centred on its minimum node in one pass. Each later
    pass uses a new hash ordering, which shrinks any graph by a constant factor on average, so a
    chain of n nodes takes O(log n) passes. Each pass processes only the remaining edges, and only
    the labels stay materialized.

    Each pass uses one task per ``edges_per_task`` edges, since the final passes have few edges.
    """
    with Workspace() as workspace:
        remaining, edge_count = workspace.store_counting(edges.select("a", "b"))
        if not edge_count:
            return remaining.toDF("node", "label").limit(0)
        levels: list[DataFrame] = []
        while edge_count:
            tasks = math.ceil(edge_count / edges_per_task)
            edges = remaining.coalesce(tasks)
            levels.append(
                workspace.store(_find_min_neighbours(edges, len(levels))).coalesce(
                    tasks
                )
            )
            contracted, edge_count = workspace.store_counting(
                _contract_edges(edges, levels[-1])
            )
            workspace.release(remaining)
            remaining = contracted
        return materialize(reduce(_propagate_labels, reversed(levels)))


def _find_min_neighbours(edges: DataFrame, pass_no: int) -> DataFrame:
    def build_sort_key(col: str) -> Column:
        priority = (
            F.lit(0)
            if pass_no < _NATURAL_ORDER_PASSES
            else F.xxhash64(F.lit(pass_no), col)
        )
        return F.struct(priority.alias("priority"), F.col(col).alias("label"))

    min_endpoint = F.least(build_sort_key("a"), build_sort_key("b")).alias("first")
    endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"), min_endpoint)
    return endpoints.groupBy("node").agg(F.min("first")["label"].alias("label"))


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = join_group_summary(
            edges, labels.toDF(endpoint, f"label_{endpoint}"), [endpoint]
        )
    cols = ["label_a", "label_b"]
    cross_edges = edges.filter(F.col("label_a") != F.col("label_b"))
    return cross_edges.select(
        F.least(*cols).alias("a"), F.greatest(*cols).alias("b")
    ).distinct()


def _propagate_labels(parent_labels: DataFrame, level: DataFrame) -> DataFrame:
    joined = join_group_summary(
        level, parent_labels.toDF("label", "_merged"), ["label"], "left"
    )
    return joined.select("node", F.coalesce("_merged", "label").alias("label"))
