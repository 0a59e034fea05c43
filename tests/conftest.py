import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from kinoflow.session import build_session

    scratch = tempfile.mkdtemp(prefix="kinoflow-test-")
    session = build_session(
        "local[8]", app_name="kinoflow-tests", shuffle_partitions=8,
        extra_conf={"spark.sql.warehouse.dir": f"{scratch}/warehouse",
                    "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    from kinoflow.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(session, f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="kinoflow-run-")
