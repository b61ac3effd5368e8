"""Every query with a SQL equivalent matches DuckDB on sample, edge-case and empty tables."""

from __future__ import annotations

import importlib
import re
from importlib.util import find_spec

import pytest

from filmstrata import queries
from tests.support import assert_matches_sql, recorded_events

UNSCALABLE_OPERATORS = "CartesianProduct|NestedLoopJoin|BatchEvalPython"

# Queries whose module has a companion `_sql` module of reference statements.
QUERIES_WITH_SQL = {
    name: query
    for name, query in queries.get_queries_by_name().items()
    if find_spec(f"{query.__module__}_sql")
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, on_all_data, tmp_path, name):
    query = QUERIES_WITH_SQL[name]
    sql = getattr(importlib.import_module(f"{query.__module__}_sql"), name.upper())

    with recorded_events(spark, tmp_path) as events:
        on_all_data(
            lambda data_dir: assert_matches_sql(query(spark, data_dir), sql, data_dir)
        )
    node_names = " ".join({node["nodeName"] for node in events.plan_steps()})
    assert "Scan" in node_names and not re.search(UNSCALABLE_OPERATORS, node_names)
