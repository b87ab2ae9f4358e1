import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from foldwise.session import build_session

JOBS_AT_ONCE = 4
OUTCOME_KEY = pytest.StashKey()


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("foldwise tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def side_by_side(request):
    """In a parametrised test, ``side_by_side(param_name, run)`` returns ``run`` applied to this case's parameter.

    The first case runs all selected cases concurrently, since a job on a small table leaves most cores idle.
    """

    def get_result(param_name, run):
        if OUTCOME_KEY not in request.node.stash:
            cases = [
                item
                for item in request.session.items
                if getattr(item, "function", None) is request.function
            ]
            with ThreadPoolExecutor(JOBS_AT_ONCE) as pool:
                for case in cases:
                    case.stash[OUTCOME_KEY] = pool.submit(
                        run, case.callspec.params[param_name]
                    )
        return request.node.stash[OUTCOME_KEY].result()

    return get_result
