import os
from pathlib import Path

import pytest

from carestrata.session import build_session
from tests import awkward
from tests.support import LARGE_INPUT_SETTINGS, session_settings, write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def full_folder(data_root) -> str:
    """Return the path to a dataset large enough to measure model and approximation accuracy."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_folder(spark, tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def any_folder(request) -> str:
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture
def as_if_large(spark):
    """Force every operator to use its query plan for inputs too large to broadcast."""
    with session_settings(spark, LARGE_INPUT_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request):
    """Parametrize a test over the small-input and large-input query plans."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
