import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from tripgrid.session import build_session, checkpoint_root

    session = build_session(master="local[4]", app_name="tripgrid-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    checkpoint_root(session)
    yield session
    session.stop()
