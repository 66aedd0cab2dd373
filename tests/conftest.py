import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from keyflux.session import local_session

    s = local_session(cores=4, shuffle_partitions=8)
    yield s


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(DATA_DIR, "sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(DATA_DIR, "sf0.01")


@pytest.fixture
def tiny_buckets(monkeypatch):
    """Shrink scan buckets so every running aggregate crosses many bucket boundaries."""
    from keyflux.operators import scan

    monkeypatch.setattr(scan, "DEFAULT_ORDER_BUCKET", 300)
    monkeypatch.setattr(scan, "DEFAULT_TIME_BUCKET_MS", 30_000)
    monkeypatch.setattr(scan, "DEFAULT_TARGET_ROWS", 7)
    monkeypatch.setattr(scan, "HOT_ROWS", 7)
