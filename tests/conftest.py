"""Shared fixtures. Set TEST_DATA_DIR to the directory containing sf0.001, sf0.01 and sf0.1."""

import logging
import os

import pytest

from foldwright.operators.joins import HOT_KEY_ROWS_SETTING
from foldwright.runtime.session import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables

# Make small inputs exercise the code paths used at scale: disable automatic broadcast joins,
# lower the hot key threshold, and keep sorted data spread across many partitions.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.session.timeZone": "Pacific/Chatham",
    HOT_KEY_ROWS_SETTING: "5",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that sets Spark config options for the duration of a test."""
    modified_keys = set()

    def set_conf(conf: dict[str, str]) -> None:
        modified_keys.update(conf)
        for key, value in conf.items():
            spark.conf.set(key, value)

    yield set_conf
    for key in modified_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_on_a_cluster(configure):
    configure(CLUSTER_LIKE_CONF)


@pytest.fixture(scope="session")
def tiny() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def medium() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), files=3, **generate_edge_case_tables()
    )


@pytest.fixture
def reported(caplog):
    """Return a function that collects all metrics logged so far."""
    caplog.set_level(logging.INFO, "foldwright")

    def get_metrics() -> dict:
        records = [record for record in caplog.records if record.name == "foldwright"]
        return {
            name: value for record in records for name, value in record.figures.items()
        }

    return get_metrics
