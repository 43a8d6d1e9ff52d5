import os

import pytest

from cartcast.session import build_session, configured
from cartcast.sources.shop import Shop
from tests import shops


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "cartcast-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The next three settings only reduce fixed overhead, which dominates on small inputs.
            "spark.buffer.pageSize": "1m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # DST skipped midnight here on 2014-10-19. Results must not depend on the time zone.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def without_broadcast(spark):
    """Disable automatic broadcast joins so joins are planned as for large tables on a cluster."""
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def samples_folder():
    """The sample data directory. Dependent tests are skipped if `TEST_DATA_DIR` is not set."""
    return os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")


@pytest.fixture(scope="session")
def sample(spark, samples_folder):
    """A realistic shop dataset with 60,000 log rows."""
    return Shop(spark, os.path.join(samples_folder, "sf0.01"))


@pytest.fixture(scope="session")
def small_sample(spark, samples_folder):
    """A realistic shop dataset with 6,000 log rows."""
    return Shop(spark, os.path.join(samples_folder, "sf0.001"))


@pytest.fixture(scope="session")
def example(spark, tmp_path_factory):
    """A shop dataset small enough to compute expected results by hand."""
    return Shop(
        spark,
        shops.write_shop(tmp_path_factory.mktemp("example"), shops.example_tables()),
    )


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    """A shop dataset with skewed keys, duplicates, ties, boundary timestamps and extreme IDs."""
    return Shop(
        spark,
        shops.write_shop(
            tmp_path_factory.mktemp("awkward"), shops.generate_skewed_tables()
        ),
    )


@pytest.fixture(params=["sample", "awkward"])
def shop(request):
    """Parametrize a test over the realistic and edge-case shop datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    """A shop dataset with empty tables."""
    return Shop(spark, shops.write_shop(tmp_path_factory.mktemp("empty"), {}))
