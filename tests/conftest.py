from __future__ import annotations

from contextlib import ExitStack

import pytest

from leadcast.operators.skew import BROADCAST_ROWS_CONF, ROWS_PER_SLICE_CONF
from leadcast.session import build_session, changed_settings
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return the path to a small edge-case dataset with nulls, duplicates and hot keys."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for one test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            changed_settings(spark, {name: str(value)})
        )


@pytest.fixture
def as_if_large(configure):
    """Force large-table code paths on small inputs: salting, slicing, shuffles and many tasks."""
    configure(ROWS_PER_SLICE_CONF[0], 8)
    configure(BROADCAST_ROWS_CONF[0], 1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
