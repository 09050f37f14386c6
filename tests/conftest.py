import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from epiframe.session import CHECKPOINT_DIR_KEY, build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("epiframe-tests", master="local[8]", shuffle_partitions=8)
    if not (session.conf.get(CHECKPOINT_DIR_KEY, None)
            or session.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
            or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="epiframe-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
