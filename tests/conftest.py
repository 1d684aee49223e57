import os
import tempfile

import pytest

from farebox.session import local_session


def data_root(sf: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="farebox-tests-")
    s = local_session("farebox-tests", cores="*", shuffle_partitions=8,
                      checkpoint_dir=os.path.join(scratch, "checkpoints"))
    yield s


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="farebox-out-")
