"""Spark session setup for the CLI. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_DEFAULTS = {
    "spark.app.name": "claimdock",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # One run generates more classes than the default codegen cache holds, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def start_session(settings: Mapping[str, str]) -> SparkSession:
    spark = SparkSession.builder.config(map={**_DEFAULTS, **settings}).getOrCreate()
    sc = spark.sparkContext
    # Streams keep one state store per shuffle partition; the default 200 is too many in local mode.
    if sc.master.startswith("local") and not spark.conf.get(
        _SHUFFLE_PARTITIONS_KEY, None
    ):
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, str(sc.defaultParallelism))
    return spark
