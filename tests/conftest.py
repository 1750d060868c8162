import os
import sys
import tempfile
import time
from pathlib import Path

import pytest

os.environ.setdefault("TZ", "UTC")
if hasattr(time, "tzset"):
    time.tzset()
sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
sys.path.insert(0, str(Path(__file__).resolve().parent))

from eventlane.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="eventlane-tests-")
    session = build_session("local[4]", "eventlane-tests", 8,
                            {"spark.checkpoint.dir": f"{scratch}/checkpoints",
                             "spark.sql.streaming.checkpointLocation": f"{scratch}/streams"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    from oracle import data_dir
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    from oracle import data_dir
    return data_dir("odd")


@pytest.fixture(scope="session")
def duck001(sf001):
    from oracle import duck
    return duck(sf001)


@pytest.fixture(scope="session")
def duck_odd(odd):
    from oracle import duck
    return duck(odd)
