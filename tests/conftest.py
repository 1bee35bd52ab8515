import os
from pathlib import Path

import pytest

from screenlake import build_session
from tests.catalogs import make_edge_case_tables, write_catalog


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone far from UTC to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    clear_hadoop_defaults(session)
    return session


def clear_hadoop_defaults(session) -> None:
    """Clear Hadoop's default settings. Serializing them is much of the overhead of a tiny job."""
    session._jvm.org.apache.hadoop.mapred.JobConf()
    session._jvm.org.apache.hadoop.hdfs.HdfsConfiguration()
    session.sparkContext._jsc.hadoopConfiguration().clear()


@pytest.fixture
def configure(spark):
    """Override Spark settings for the duration of a test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable partition coalescing so small data spans several tasks, as large data would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_folder():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_folder():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_folder():
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_catalog(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_catalog(tmp_path_factory.mktemp("empty"), {})
