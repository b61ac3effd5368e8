"""SparkSession creation and default configuration for the project's jobs."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Static configs that cannot be changed after the session starts.
_STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Capturing the call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Merges and iterative jobs repeat their plans and would overflow the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

_SQL_DEFAULTS = {"spark.sql.session.timeZone": "UTC"}

# Joins rely on adaptive query execution (AQE) to split skewed partitions, even when that adds
# an extra shuffle downstream.
SKEW_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Number of active :func:`with_defaults` contexts using each (session, config key) pair.
_CONF_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()
_CONF_REF_COUNTS_LOCK = threading.Lock()


def get_session(
    app_name: str = "filmstrata",
    master: str | None = None,
    extra_conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Pass other configs, like connector jars, in ``extra_conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(
        map={**_STARTUP_DEFAULTS, **(extra_conf or {})}
    ).getOrCreate()
    for key, value in get_unset_defaults(
        spark, {**_SQL_DEFAULTS, **SKEW_DEFAULTS}
    ).items():
        spark.conf.set(key, value)
    return spark


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the defaults whose config keys are not explicitly set on the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def configured(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configs, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def with_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for configs that are not explicitly set on the session.

    Contexts may overlap across threads: a config is unset when the last context using it exits.
    """
    with _CONF_REF_COUNTS_LOCK:
        unset_defaults = get_unset_defaults(spark, defaults)
        for key, value in unset_defaults.items():
            spark.conf.set(key, value)
        conf_refs = [
            (spark, key)
            for key in defaults
            if key in unset_defaults or _CONF_REF_COUNTS[spark, key]
        ]
        _CONF_REF_COUNTS.update(conf_refs)
    try:
        yield
    finally:
        with _CONF_REF_COUNTS_LOCK:
            _CONF_REF_COUNTS.subtract(conf_refs)
            for _, key in conf_refs:
                if not _CONF_REF_COUNTS[spark, key]:
                    del _CONF_REF_COUNTS[spark, key]
                    spark.conf.unset(key)
