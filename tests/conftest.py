import math
import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.abspath(os.path.join(os.path.dirname(__file__), "..")))


@pytest.fixture(scope="session")
def spark():
    from civiclake.session import build_session

    work = tempfile.mkdtemp(prefix="civiclake-tests-")
    s = build_session("local[*]", "civiclake-tests", shuffle_partitions=8, checkpoint_dir=f"{work}/shared")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def work_dir(tmp_path):
    return str(tmp_path)


def _plain(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def rows(df):
    """Collected rows as plain tuples (NaN as text), sorted for order-free comparison."""
    out = [tuple(_plain(v) for v in r) for r in df.collect()]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))
