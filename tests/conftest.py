from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallydock.session import build_session
from tallydock.sources.store import TableStore
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("tallydock-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Return data directories by name: three supplied scale factors, small edge-case tables, and empty tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    data_root = Path(os.environ["TEST_DATA_DIR"])
    data_dirs = {
        "small": data_root / "sf0.001",
        "medium": data_root / "sf0.01",
        "large": data_root / "sf0.1",
    }
    for name, tables in {
        "awkward": awkward.generate_tables(seed=1),
        "empty": {},
    }.items():
        data_dirs[name] = awkward.write(tmp_path_factory.mktemp(name), tables)
    return {name: str(path) for name, path in data_dirs.items()}


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def shuffling(spark) -> SparkSession:
    """Return a session that simulates large tables: no auto-broadcast or partition coalescing, low skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    return session
