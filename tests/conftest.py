import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="rostra-test-")
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("rostra-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(scratch)
    yield session


@pytest.fixture(scope="session")
def sf001():
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return str(data_root() / "odd")
