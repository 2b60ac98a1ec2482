import os
import sys
import tempfile
from datetime import datetime, timedelta, timezone

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from rivulet.session import get_session

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def at(ms: float) -> datetime:
    """A timestamp ``ms`` milliseconds after 2024-01-01T00:00:00Z."""
    return T0 + timedelta(milliseconds=ms)


@pytest.fixture(scope="session")
def spark():
    ck = tempfile.mkdtemp(prefix="rivulet-test-")
    s = get_session("rivulet-tests", master="local[4]", shuffle_partitions=4,
                    extra={"spark.checkpoint.dir": ck})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="rivulet-run-")


RECORD_DDL = "topic STRING, partition INT, offset BIGINT, key STRING, value STRING, timestamp TIMESTAMP"


def records(spark, rows):
    """Record frame from ``(topic, partition, offset, key, value, ms)`` tuples."""
    return spark.createDataFrame([(t, p, o, k, v, at(ms)) for t, p, o, k, v, ms in rows], RECORD_DDL)
