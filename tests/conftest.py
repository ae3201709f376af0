import uuid

import pytest

from cinderlake.session import build_session
from cinderlake.storage.layout import Lakehouse
from tests.awkward import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny jobs, which do not benefit from the optimizing (C2) JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Listing local directories on the driver is faster than launching a parallel listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
        # Results must not depend on the session's time zone, so the tests run in an unusual one.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("cinderlake tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lake(tmp_path):
    return Lakehouse(
        str(tmp_path / "curated zone"),
        grain="day",
        prefix=f"test_{uuid.uuid4().hex[:8]}_",
    )


@pytest.fixture
def configured(spark):
    """Yield a function that overrides session settings, and restore the original values after the test."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def awkward_dataset(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dataset(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"), empty=True)
