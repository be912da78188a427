import os

import pytest

from farelens.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # All tests of a run share the session that comes first, so its memory is that of `tests/conftest.py`.
    session = build_session("local[*]", **{"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g",
                                           "farelens.workspace.dir": str(tmp_path_factory.mktemp("llm"))})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
