"""Tests for keyed operators: joins, connected components, validity intervals and comparisons."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import pairwise

import pytest

from filmstrata.operators.components import (
    connected_components,
    build_edges_by_attributes,
)
from filmstrata.operators.history import build_validity_intervals
from filmstrata.operators.joins import join_on_key, interval_join
from filmstrata.operators.skew import compute_salt_counts
from filmstrata.operators.validation import find_changed_keys
from filmstrata.plans.monitoring import find_near_miss_keys
from filmstrata.session import configured
from tests import brute_force
from tests.support import assert_rows

START = datetime(2025, 3, 28)


def test_long_randomly_ordered_chain_forms_one_component(frame):
    nodes = random.Random(1).sample(range(1000), 120)
    edges = [*pairwise(nodes[:100]), *[(nodes[100], node) for node in nodes[101:]]]
    assert_rows(
        connected_components(frame("a int, b int", edges)),
        brute_force.components(edges),
    )


def test_keys_with_shared_attribute_form_star_graph(frame):
    df = frame(
        "key int, name string", [*[(key, "Pilot") for key in range(50)], (7, "Own")]
    )
    assert_rows(
        build_edges_by_attributes(df, "key", ["name"]),
        [(0, key) for key in range(1, 50)],
    )


@pytest.mark.parametrize("minutes", [1, 7, 10**6])
def test_validity_intervals_are_independent_of_time_bucket_size(frame, minutes):
    rng = random.Random(minutes)
    timestamps = [
        START + timedelta(seconds=second) for second in rng.sample(range(3600), 300)
    ]
    observations = [(ts, rng.choice([7.0] * 5 + [7.1])) for ts in timestamps]
    rows = [
        *[("busy", *observation) for observation in observations],
        ("quiet", START, 7.0),
    ]
    df = frame("key string, at timestamp_ntz, score double", rows)

    expected = [("busy", *interval) for interval in brute_force.periods(observations)]
    actual = build_validity_intervals(
        df, "key", "at", "score", timedelta(minutes=minutes)
    )
    assert_rows(actual, [*expected, ("quiet", START, None, 7.0, 1)])


def test_salted_left_join_matches_unsalted_join(frame):
    left = frame(
        "key int, name string", [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "d")]
    )
    right = frame(
        "key int, score int", [*[(1, n % 3) for n in range(40)], (2, None), (None, 0)]
    )
    assert list(compute_salt_counts(right, "key")) == ["1"]
    assert_rows(
        join_on_key(left, right, "key", "left"), left.join(right, "key", "left")
    )


def test_interval_join_includes_start_and_excludes_end_across_dst_transition(
    spark, frame
):
    week = timedelta(days=7)
    microsecond = timedelta(microseconds=1)
    offsets = [-microsecond, timedelta(0), week - microsecond, week]
    left = frame("key int, opened timestamp_ntz", [(1, START), (2, START)])
    right = frame(
        "key int, seen timestamp_ntz", [(1, START + offset) for offset in offsets]
    )
    with configured(spark, {"spark.sql.session.timeZone": "Europe/Paris"}):
        joined_df = interval_join(left, right, "key", ("opened", "seen"), week)
        assert_rows(
            joined_df, [(1, START, START), (1, START, START + week - microsecond)]
        )


def test_find_changed_keys_classifies_changes(frame):
    schema = "key string, year int, name string"
    common_rows = [("same", 1, "x"), ("copied", 1, "x"), ("edited", 2, "kept")]
    before = frame(schema, [*common_rows, ("gone", 1, "x"), ("edited", 1, "x")])
    after = frame(
        schema,
        [*common_rows, (None, 1, "x"), ("edited", None, "x"), ("copied", 1, "x")],
    )
    expected = [
        ("gone", "removed", 1, 0, None),
        (None, "added", 0, 1, None),
        ("edited", "changed", 2, 2, "year"),
        ("copied", "changed", 1, 2, ""),
    ]
    assert_rows(find_changed_keys(before, after, "key"), expected)


def test_near_miss_keys_exclude_exact_matches(frame):
    titles = frame("tconst string", ["tt1", "tt1", "Tt1", "tt2", None])
    ratings = frame("tconst string", ["TT1 ", "TT1 ", "tt1", "tt3", None])
    assert_rows(find_near_miss_keys(titles, ratings), [("TT1 ", 2, "Tt1", 2)])
