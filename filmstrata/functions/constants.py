"""Array and map literals for values known when the query plan is built."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def collection_literal(value: Sequence | Mapping, data_type: str) -> Column:
    """Build an array or map literal via a single JSON string to avoid a JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})
