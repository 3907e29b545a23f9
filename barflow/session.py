"""Spark session setup for jobs run from the command line."""

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Only affects how timestamps are displayed: every job computes in an explicit time zone.
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single micro-batch generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    name: str = "barflow", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The caller sets master, memory and cluster shuffle partitions."""
    builder = SparkSession.builder.appName(name)
    spark = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
    if is_local_mode(spark) and not spark.conf.get(
        "spark.sql.shuffle.partitions", None
    ):
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def with_default_setting(spark: SparkSession, name: str, value: str) -> SparkSession:
    """Return ``spark`` if the config is already set, otherwise a new session with it applied.

    ``spark`` is never modified. The new session shares the SparkContext and inherits all settings,
    but has its own temporary views.
    """
    settings = spark.conf.getAll
    if name in settings:
        return spark
    new_session = spark.newSession()
    for key, conf_value in {
        **settings,
        name: value,
    }.items() - new_session.conf.getAll.items():
        new_session.conf.set(key, conf_value)
    return new_session


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))
