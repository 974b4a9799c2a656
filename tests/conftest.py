import os
from pathlib import Path

import pytest

from tests.awkward import write_edge_case_snapshot
from tillhouse.operators.skew import MIN_SLICE_ROWS_SETTING
from tillhouse.session import build_session
from tillhouse.sources.warehouse import MIN_BUCKET_BYTES_SETTING, Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone far from UTC, since results must not depend on it."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.driver.memory": "3g",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Test jobs are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample snapshots sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_snapshot(tmp_path_factory) -> Path:
    return write_edge_case_snapshot(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing_folder(tmp_path) -> Path:
    return tmp_path / "landing"


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    previous_values = []

    def set_conf(key, value):
        previous_values.append((key, spark.conf.get(key, None)))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(previous_values):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def small_slices(configure):
    """Lower the skew threshold so that a key with a few dozen rows is treated as a hot key."""
    configure(MIN_SLICE_ROWS_SETTING, "12")


@pytest.fixture
def small_buckets(configure):
    """Set the bucketing size threshold to zero so that even the smallest load is bucketed."""
    configure(MIN_BUCKET_BYTES_SETTING, "0")


@pytest.fixture(params=["whole keys", "sliced keys"])
def either_slicing(request):
    if request.param == "sliced keys":
        request.getfixturevalue("small_slices")
