import os
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import count
from pathlib import Path
from threading import Event, Thread

import pytest
from pyspark.sql import SparkSession

from reelrank.sources import filesystem
from reelrank.sources.scratch import scratch_scope
from tests import datasets
from tests.helpers import configured, shrunken_limits

pytest_plugins = ["tests.workers"]


@pytest.fixture(scope="session")
def session(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "8",
        # Use a large UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Fault-injection tests lose shuffle files far more often than a real cluster would.
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Reduce planning and codegen overhead, which dominates the suite's many short queries.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.ui.explainMode": "simple",
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    yield session
    session.stop()


@pytest.fixture
def spark(session) -> Iterator[SparkSession]:
    with scratch_scope(session):
        yield session


@pytest.fixture
def configure(spark) -> Iterator:
    """Yield a function that overrides Spark session config for the current test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(configured(spark, settings))


@pytest.fixture
def outgrown(spark) -> Iterator[None]:
    with shrunken_limits(spark):
        yield


@pytest.fixture
def fail_write(monkeypatch):
    """Return a function that makes one table write fail after writing its data but before committing."""

    def inject_failure(table: str, skip: int = 0) -> None:
        original_write_note = filesystem.write_note
        commit_counter = count()

        def failing_write_note(spark: SparkSession, path: str, text: str = "") -> None:
            if f"/{table}/commits/" in path and next(commit_counter) == skip:
                raise OSError("stopped for the test")
            original_write_note(spark, path, text)

        monkeypatch.setattr(filesystem, "write_note", failing_write_note)

    return inject_failure


@pytest.fixture
def lose_executors(spark) -> Iterator:
    """Yield a function that starts dropping all map outputs and cached blocks, with backoff so jobs can finish."""
    jsc, stop_event = spark.sparkContext._jsc, Event()
    spark_env = jsc.sc().env()

    def simulate_executor_loss() -> None:
        delay = 0.2
        while not stop_event.wait(delay):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in jsc.getPersistentRDDs():
                spark_env.blockManager().removeRdd(rdd_id)
            delay *= 1.3

    thread = Thread(target=simulate_executor_loss)
    yield thread.start
    stop_event.set()
    if thread.is_alive():
        thread.join()


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def sample_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return datasets.write_tables(
        tmp_path_factory.mktemp("awkward"), **datasets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return datasets.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def planted_dir(tmp_path_factory) -> str:
    return datasets.write_tables(
        tmp_path_factory.mktemp("planted"), **datasets.make_low_rank_tables()
    )
