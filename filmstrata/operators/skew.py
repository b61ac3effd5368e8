"""Key salting for skewed joins that adaptive query execution cannot handle.

Rows with a hot key are distributed across several salts, and matching rows on the other side are
replicated once per salt. All other keys have a single salt and are not replicated.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.constants import collection_literal
from filmstrata.operators.sketches import find_frequent_keys

# Maps each hot key, cast to string, to its number of salts.
SaltCounts = Mapping[str, int]

# Minimum fraction of rows for a hot key, which caps the number of hot keys at 1,000.
_MIN_HOT_KEY_SHARE = 0.001

# Over-provision salts, since several may hash to the same partition.
_SALTS_PER_TASK = 4


def compute_salt_counts(df: DataFrame, key: str) -> SaltCounts:
    """Compute salt counts for keys larger than an average partition. Reads only the key column."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = df.select(F.col(key).cast("string"))
    hot_keys = find_frequent_keys(
        keys, key, max(1 / num_partitions, _MIN_HOT_KEY_SHARE)
    ).collect()
    return {
        hot_key: min(
            row_count,
            math.ceil(row_count / total_rows * num_partitions * _SALTS_PER_TASK),
        )
        for hot_key, row_count, total_rows in hot_keys
    }


def get_salt_count(key: str, salt_counts: SaltCounts) -> Column:
    """Return the salt count for each row's key, defaulting to 1."""
    if not salt_counts:
        return F.lit(1)
    key_str = F.col(key).cast("string")
    return F.when(
        key_str.isin(*salt_counts),
        collection_literal(salt_counts, "map<string,int>")[key_str],
    ).otherwise(1)


def assign_salt(key: str, salt_counts: SaltCounts, salt_source: Column) -> Column:
    """Derive each row's salt from ``salt_source``, which must be stable across task retries."""
    return F.pmod(salt_source, get_salt_count(key, salt_counts)).cast("int")


def explode_salts(key: str, salt_counts: SaltCounts) -> Column:
    """Return a generator expression that replicates each row once per salt of its key."""
    return F.explode(F.sequence(F.lit(0), get_salt_count(key, salt_counts) - 1))
