import os
from pathlib import Path

import pytest

from emberwatch.operators import features, joins, sampling, slices, timelines
from emberwatch.session import start_session
from tests import datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = start_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            # Tests run thousands of tiny queries, so compilation takes longer than execution.
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            # A large UTC offset exposes jobs whose dates depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Return a directory of input tables with about 15,000 employees."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_data() -> str:
    """Return a directory of input tables with about 1,500 employees."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return datasets.write_tables(
        tmp_path_factory.mktemp("awkward"), **datasets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return datasets.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def large_scale_paths(spark, monkeypatch):
    """Lower all size thresholds so that small inputs exercise the large-scale code paths."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(slices, "MIN_SLICE_ROWS", 4)
    monkeypatch.setattr(sampling, "MAX_BOUNDARY_ROWS", 1)
    monkeypatch.setattr(features, "MAX_INLINE_LEVELS", 2)
    monkeypatch.setattr(timelines, "MAX_KINDS_SIDE_BY_SIDE", 1)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
