import os
from pathlib import Path

import pytest

from maltlake.session import build_session
from maltlake.storage.lake import DataLake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session that retries failed tasks once and uses a large UTC offset to expose time zone bugs."""
    settings = {
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[4, 2]", settings)


@pytest.fixture(scope="session")
def data_dir():
    """Return the folder containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def lake(spark, tmp_path):
    return DataLake(spark, tmp_path / "lake")
