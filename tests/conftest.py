import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cardlens.operators.skew import TASK_ROWS_SETTING
from cardlens.session import build_session, preferring
from tests.awkward_data import generate_edge_case_datasets
from tests.support import FORBIDDEN_PLAN_NODES, executed_plans, make_datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "3",
        # A zone with DST exposes any dependence of wall-clock timestamps on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        # Each plan runs once, so the optimizing JIT compiler would only compete with tasks for CPU. Use vfork because
        # Hadoop spawns a process for every file it creates.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m "
            "-Djdk.lang.Process.launchMechanism=VFORK"
        ),
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        # The inputs are tiny, so large buffers and detailed plan descriptions only add overhead.
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "10",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "100",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return make_datasets(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_datasets()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return make_datasets(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Exercise large-input code paths on small data by lowering the skew threshold and disabling auto-broadcast."""
    with preferring(
        spark, {TASK_ROWS_SETTING: "20", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


@pytest.fixture
def scalable_plans(spark: SparkSession) -> Iterator[None]:
    """Fail the test if any executed plan matches `FORBIDDEN_PLAN_NODES`, or if no plan is executed."""
    with executed_plans(spark) as plans:
        yield
    assert plans and not [
        node for plan in plans for node in FORBIDDEN_PLAN_NODES.findall(plan)
    ]


@pytest.fixture(params=["small_data", "awkward_data"])
def any_data(request: pytest.FixtureRequest) -> str:
    """Run the test on the small dataset, then on the edge-case dataset with `as_if_large` enabled."""
    return _selected_data(request)


@pytest.fixture(params=["medium_data", "awkward_data"])
def realistic_data(request: pytest.FixtureRequest) -> str:
    """Run the test on the medium dataset, then on the edge-case dataset with `as_if_large` enabled."""
    return _selected_data(request)


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def _selected_data(request: pytest.FixtureRequest) -> str:
    if request.param == "awkward_data":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)
