import os
from pathlib import Path

import pytest

from tests.support import SourceTables
from visatide.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(4, {"spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


def sample(data_root: Path, name: str) -> str:
    if name == "odd" and not (data_root / name).is_dir():
        pytest.skip("the sample with extra nulls and repeats is optional")
    return str(data_root / name)


@pytest.fixture(params=["sf0.01", "odd"])
def sample_dir(request, data_root) -> str:
    """Parametrize a test over the sample dataset directories."""
    return sample(data_root, request.param)


@pytest.fixture(params=["sf0.01", "odd", "awkward"])
def data_dir(request, data_root) -> str:
    """Parametrize a test over the sample datasets and the edge cases in its module's ``awkward_dir`` fixture."""
    return (
        request.getfixturevalue("awkward_dir")
        if request.param == "awkward"
        else sample(data_root, request.param)
    )


@pytest.fixture
def tables(tmp_path) -> SourceTables:
    return SourceTables(tmp_path / "tables")


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")
