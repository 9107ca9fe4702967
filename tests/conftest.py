import os
from pathlib import Path

import pytest

from skymart.session import build_session
from tests.awkward_tables import write_edge_case_tables, write_empty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.buffer.pageSize": "1m",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={temp_dir}",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Map dataset names to directories: two from TEST_DATA_DIR, one edge-case and one empty."""
    test_data_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "small": str(test_data_dir / "sf0.001"),
        "medium": str(test_data_dir / "sf0.01"),
        "awkward": write_edge_case_tables(tmp_path_factory.mktemp("awkward")),
        "empty": write_empty_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(params=["medium", "awkward", "empty"])
def data_dir(request, folders) -> str:
    """Parametrize a test over the realistic, edge-case and empty datasets."""
    return folders[request.param]


@pytest.fixture
def set_conf(spark):
    """Override Spark session config for one test and restore it on teardown."""
    original_conf = {}

    def override_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
