from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from hotcells import runtime
from hotcells.runtime import get_spark_session, session_settings
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session in a time zone with daylight saving, to expose time zone dependencies."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = get_spark_session("hotcells tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return the data directories for each scale factor and the edge-case and empty datasets."""
    scale_factors = ("sf0.001", "sf0.01", "sf0.1")
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {', '.join(scale_factors)}",
            pytrace=False,
        )
    dirs = {
        scale_factor: f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"
        for scale_factor in scale_factors
    }
    dirs["awkward"] = awkward_tables.write(tmp_path_factory.mktemp("awkward"))
    dirs["empty"] = awkward_tables.write(tmp_path_factory.mktemp("empty"), empty=True)
    return dirs


@pytest.fixture(params=["sf0.01", "awkward"])
def data_dir(request: pytest.FixtureRequest, data_dirs: dict[str, str]) -> str:
    return data_dirs[request.param]


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE coalescing so small inputs span multiple partitions, as large ones would."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def stored_tables(
    tmp_path_factory: pytest.TempPathFactory, monkeypatch: pytest.MonkeyPatch
) -> Callable[[], int]:
    """Isolate the shared directory for a test and return a function that counts its tables."""
    shared_dir = tmp_path_factory.mktemp("shared")
    monkeypatch.setattr(runtime, "shared_folder", lambda _: str(shared_dir))
    return lambda: len(list(shared_dir.glob("*/rows")))
