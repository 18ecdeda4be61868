"""Shared fixtures: a Spark session, empty stores and input datasets."""

import pytest

from tailwatch.session import build_session
from tailwatch.sources.filesystem import Folder
from tailwatch.sources.inputs import Inputs
from tailwatch.sources.store import Store
from tests import datasets
from tests.support import SimulatedCrash, data_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        # Use four cores and retry failed tasks once.
        "local[4,2]",
        {
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "3",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.driver.memory": "3g",
            # Use a zone far from UTC with daylight saving time to catch time zone dependencies.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.checkpoint.dir": str(work_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def golden(spark, tmp_path_factory):
    """Golden dataset of three aircraft with hand-calculated expected results."""
    return Inputs(
        spark, write_tables(tmp_path_factory.mktemp("golden"), **datasets.GOLDEN_TABLES)
    )


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    """Small edge-case dataset with ties, duplicates, nulls, hot keys and malformed text."""
    return Inputs(
        spark,
        write_tables(
            tmp_path_factory.mktemp("awkward"), **datasets.make_edge_case_tables()
        ),
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    """Dataset in which every table except `tree_models` is empty."""
    folder = write_tables(
        tmp_path_factory.mktemp("empty"), tree_models=datasets.make_edge_case_models()
    )
    return Inputs(spark, folder)


@pytest.fixture(scope="session")
def fleet(spark):
    """Synthetic dataset in which sensor values and delays rise before most interruptions."""
    return Inputs(spark, data_dir("sf0.01"))


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a function that makes the nth upcoming commit fail once, after writing its data."""
    original_publish_text = Folder.publish_text

    def inject_failure(n: int = 1) -> None:
        countdown = iter(range(n, 0, -1))

        def failing_publish_text(folder, name, text):
            if name.startswith("_commits") and next(countdown, 0) == 1:
                raise SimulatedCrash
            return original_publish_text(folder, name, text)

        monkeypatch.setattr(Folder, "publish_text", failing_publish_text)

    return inject_failure


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable automatic broadcast joins and partition coalescing to mimic large-table plans."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    original_conf = {name: spark.conf.get(name) for name in conf_overrides}
    for name, value in conf_overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)
