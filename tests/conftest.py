"""Shared fixtures. TEST_DATA_DIR is the directory containing the datasets at each scale factor."""

from __future__ import annotations

import os
import random
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from millrace.session import build_session
from millrace.sources.datasets import DATASETS
from millrace.storage import StoragePath
from tests.awkward import generate_edge_case_datasets
from tests.support import add_file

_MAX_CONCURRENT_CASES = 6


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--dataset",
        default="sf0.01",
        help="folder in TEST_DATA_DIR to check whole queries on",
    )
    parser.addoption(
        "--awkward-seed",
        type=int,
        default=1,
        help="seed of the datasets that the tests build",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    derby_log = tmp_path_factory.mktemp("derby") / "derby.log"
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Disable the optimizing JIT compiler: thousands of tiny queries run faster without it.
        "spark.driver.extraJavaOptions": (
            f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.stream.error.file={derby_log}"
        ),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_at_scale(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-input code paths: no auto-broadcast, and skewed keys are split.

    Its time zone differs from UTC in both date and hour.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    return session


@pytest.fixture(scope="session")
def data_dir(pytestconfig: pytest.Config) -> str:
    return os.path.join(
        os.environ["TEST_DATA_DIR"], pytestconfig.getoption("--dataset")
    )


@pytest.fixture(scope="session")
def awkward_seed(pytestconfig: pytest.Config) -> int:
    return pytestconfig.getoption("--awkward-seed")


@pytest.fixture(scope="session")
def awkward_dir(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory, awkward_seed: int
) -> str:
    """Return a directory of edge-case datasets, each shuffled and split across two files."""
    output_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in generate_edge_case_datasets(awkward_seed).items():
        shuffled = random.Random(awkward_seed).sample(rows, len(rows))
        add_file(output_dir, DATASETS[name], shuffled[::2])
        add_file(output_dir, DATASETS[name], shuffled[1::2])
    return str(output_dir)


@pytest.fixture
def work(spark: SparkSession, tmp_path: Path) -> StoragePath:
    """Return a temporary working directory; use `work / name` to build a path for a job."""
    return StoragePath(spark, str(tmp_path))


@pytest.fixture
def database() -> str:
    """Return the JDBC URL of a new in-memory Derby database in the Spark JVM."""
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture(scope="module")
def start_cases(request: pytest.FixtureRequest) -> Iterator[Callable]:
    """Provide a function that runs the selected cases of a parametrized test concurrently.

    `start_cases(test, run_case)` submits `run_case(name)` for each case and returns futures keyed by name.
    Query planning dominates jobs on small data, so running several at once takes little longer than one.
    """

    def submit_cases(
        test: Callable, run_case: Callable[[str], object]
    ) -> dict[str, Future]:
        cases = [
            item
            for item in request.session.items
            if getattr(item, "function", None) is test
        ]
        names = (case.callspec.params["name"] for case in cases)
        return {name: pool.submit(run_case, name) for name in names}

    pool = ThreadPoolExecutor(_MAX_CONCURRENT_CASES)
    yield submit_cases
    pool.shutdown(cancel_futures=True)
