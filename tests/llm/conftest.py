"""Isolated sessions, because operators change a setting while other tests' jobs are running."""

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def session(spark) -> SparkSession:
    return spark.newSession()


@pytest.fixture(scope="session")
def shuffling(cramped) -> SparkSession:
    """Session that forces large-input code paths: no broadcasts, and nearly every key salted."""
    isolated_session = cramped.newSession()
    for key, value in (
        cramped.conf.getAll.items() - isolated_session.conf.getAll.items()
    ):
        isolated_session.conf.set(key, value)
    return isolated_session
