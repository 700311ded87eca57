from __future__ import annotations

import inspect
import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from claimdock import settings
from claimdock.plans import discover_jobs
from tests import made_up

# The optimizing JIT compiler is not worth its overhead on small inputs.
_QUICK_START_JVM = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Shared session with a non-UTC time zone, so jobs that depend on the time zone fail."""
    session = (
        SparkSession.builder.master("local[8]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", _QUICK_START_JVM)
        .config("spark.default.parallelism", "2")
        .config("spark.sql.shuffle.partitions", "2")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark) -> SparkSession:
    """Session with thresholds low enough that a few rows exercise every large-input code path."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(settings.PART_BYTES.key, "12000")
    session.conf.set(settings.BLOCK_ROWS.key, "3")
    session.conf.set(settings.HOT_KEY_ROWS.key, "2")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> Path:
    return made_up.write_tables(tmp_path_factory.mktemp("odd"), made_up.odd_tables())


class CachedJobRunner:
    """Runs jobs concurrently on a data directory, at most once each, and caches their output."""

    def __init__(self, spark: SparkSession, data_dir: Path, out_root: Path):
        self.spark = spark
        self.data_dir = data_dir
        self.out_root = out_root
        self.pool = ThreadPoolExecutor(3)
        self._runs: dict[str, Future] = {}

    def start(self, *job_names: str) -> None:
        for job_name in job_names:
            if job_name not in self._runs:
                self._runs[job_name] = self.pool.submit(self._run, job_name)

    def result(self, job_name: str) -> pa.Table:
        self.start(job_name)
        return self._runs[job_name].result()

    def out_dir(self, job_name: str) -> Path:
        self.result(job_name)
        return self.out_root / job_name

    def written(self, job_name: str, table: str) -> list[dict]:
        return pq.read_table(self.out_dir(job_name) / f"{table}.parquet").to_pylist()

    def _run(self, job_name: str) -> pa.Table:
        job = discover_jobs()[job_name]
        writes_output = "out_dir" in inspect.signature(job).parameters
        options = {"out_dir": str(self.out_root / job_name)} if writes_output else {}
        return job(self.spark, str(self.data_dir), **options).toArrow()


def _runs(
    spark: SparkSession, data_dir: Path, tmp_path_factory
) -> Iterator[CachedJobRunner]:
    runner = CachedJobRunner(spark, data_dir, tmp_path_factory.mktemp("out"))
    yield runner
    runner.pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def on_odd(cramped, odd_dir, tmp_path_factory) -> Iterator[CachedJobRunner]:
    yield from _runs(cramped, odd_dir, tmp_path_factory)


@pytest.fixture(scope="session")
def on_sample(spark, samples, tmp_path_factory) -> Iterator[CachedJobRunner]:
    yield from _runs(spark, samples / "sf0.001", tmp_path_factory)


@pytest.fixture(scope="session")
def on_large_sample(spark, samples, tmp_path_factory) -> Iterator[CachedJobRunner]:
    yield from _runs(spark, samples / "sf0.1", tmp_path_factory)


def _required_jobs(item: pytest.Item) -> list[tuple[str, str]]:
    """Return the `(fixture, job)` pairs required by a test parametrized on `job`."""
    job = item.callspec.params.get("job") if hasattr(item, "callspec") else None
    return [
        (name, job)
        for name in ("on_odd", "on_sample")
        if job and name in item.fixturenames
    ]


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Order job result tests last, so the jobs run in the background during the other tests."""
    items.sort(
        key=lambda item: not {"on_odd", "on_sample"}.isdisjoint(item.fixturenames)
    )


@pytest.fixture(scope="session", autouse=True)
def _start_jobs_early(request) -> None:
    for item in request.session.items:
        for fixture_name, job in _required_jobs(item):
            request.getfixturevalue(fixture_name).start(job)
