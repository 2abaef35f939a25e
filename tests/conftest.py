import os
from pathlib import Path

import pytest

from playmart import Warehouse
from playmart.session import get_session
from tests.support import generate_edge_case_datasets, write_datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone far from UTC, to catch results that depend on the time zone."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_datasets(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_datasets(seed=1)
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_tasks(configure):
    """Disable shuffle partition coalescing and automatic broadcast joins to mimic execution on large data."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
