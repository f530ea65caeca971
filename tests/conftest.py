import os
from pathlib import Path

import pytest

from tallymark.folders import Folder
from tests import odd_tables
from tests.support import LARGE_INPUT_SETTINGS, start_session


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture(scope="session")
def huge_spark(spark):
    session = spark.newSession()
    for key, value in LARGE_INPUT_SETTINGS.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return odd_tables.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "work"))
