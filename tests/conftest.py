import os
from pathlib import Path

import pytest

from tests.awkward_shop import EDGE_CASE_ORDER_IDS, generate_edge_case_tables
from tests.support import write_export
from tillwater.session import build_session
from tillwater.sources.lake import Lake
from tillwater.sources.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    derby_log = tmp_path_factory.mktemp("derby") / "derby.log"
    java_options = [
        "-Duser.timezone=UTC",
        f"-Dderby.stream.error.file={derby_log}",
        "-XX:ReservedCodeCacheSize=512m",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "-XX:TieredStopAtLevel=1",
    ]
    session = build_session(
        master="local[*]",
        settings={
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": " ".join(java_options),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # A time zone with DST and a half-hour offset exposes dates not computed in UTC.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_export(tmp_path_factory) -> str:
    source_keys = [
        {"order_id": key}
        for key in [*EDGE_CASE_ORDER_IDS[::3], *EDGE_CASE_ORDER_IDS[::2], 777]
    ]
    tables = generate_edge_case_tables(seed=1) | {"src_order_keys": source_keys}
    return write_export(tmp_path_factory.mktemp("awkward"), **tables)


@pytest.fixture(scope="session")
def empty_export(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def exports(data_dir, awkward_export, empty_export) -> list[str]:
    """Return the paths of the realistic, edge-case and empty shop exports."""
    return [str(data_dir / "sf0.001"), awkward_export, empty_export]


@pytest.fixture
def configure(spark):
    """Yield a function that sets Spark session configs for the duration of the test."""
    changed_keys = []

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            changed_keys.append(key)
            spark.conf.set(key, value)

    yield apply_settings
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture
def many_partitions(configure) -> None:
    """Disable AQE partition coalescing, which hides partition-boundary bugs on small tables."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
