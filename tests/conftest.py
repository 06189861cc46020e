from __future__ import annotations

import os
import shutil
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starledger import (
    SourceStar,
    Sources,
    Star,
    Warehouse,
    build_session,
    load_warehouse,
)
from starledger.operators import skew
from starledger.warehouse.transient import load_temporary_warehouse
from tests.odd_shop import EdgeCaseDataset
from tests.small_shop import WEEK, shop
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.shuffle.partitions": "8",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd_shop"), EdgeCaseDataset(seed=1).tables
    )


@pytest.fixture(scope="session")
def odd_warehouse(spark: SparkSession, odd_dir: str) -> Warehouse:
    return load_temporary_warehouse(spark, odd_dir)


@pytest.fixture
def folder(tmp_path: Path) -> str:
    return str(tmp_path / "tables")


@pytest.fixture(scope="session")
def sources(spark: SparkSession) -> Sources:
    return shop(spark)


@pytest.fixture(scope="session")
def warehouse(sources: Sources, tmp_path_factory: pytest.TempPathFactory) -> Warehouse:
    """The shared, fully loaded small shop. Tests that publish must use ``own_warehouse``."""
    return load_warehouse(
        sources, WEEK, str(tmp_path_factory.mktemp("small_warehouse"))
    )


@pytest.fixture
def own_warehouse(warehouse: Warehouse, folder: str) -> Warehouse:
    """A per-test copy of the small shop warehouse that is safe to modify."""
    shutil.copytree(warehouse.folder, folder)
    return Warehouse.open(warehouse.spark, folder)


@pytest.fixture(params=["stored", "unstored"])
def star(
    request: pytest.FixtureRequest, warehouse: Warehouse, sources: Sources
) -> Star:
    """The small shop star schema, backed by a published warehouse or directly by its sources."""
    return warehouse if request.param == "stored" else SourceStar(sources, WEEK)


@pytest.fixture
def fine_grained(spark: SparkSession) -> SparkSession:
    """A session that plans small tables like large ones: many partitions and no auto-broadcast."""
    session = spark.newSession()
    settings = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


@pytest.fixture
def counts_every_row(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the hot key threshold to 12 rows so that small tables are salted too."""
    monkeypatch.setattr(skew, "HOT_ROWS", 12)
