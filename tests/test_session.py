from __future__ import annotations

from unittest.mock import Mock

import pytest

from leadcast import filesystem
from leadcast.session import (
    CHECKPOINT_DIR_CONF,
    materialize,
    get_shared_folder,
    temporary_tables,
)


def mock_session(master: str, conf: dict) -> Mock:
    session = Mock(conf=conf)
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_shared_folder_uses_configured_checkpoint_dir():
    session = mock_session("yarn", {CHECKPOINT_DIR_CONF: "hdfs:///shared/"})
    assert get_shared_folder(session) == "hdfs:///shared"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        get_shared_folder(mock_session(master, {}))


def test_local_session_sets_default_checkpoint_dir():
    session = mock_session("local[2]", {})
    checkpoint_dir = get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_materialize_writes_to_shared_folder(spark):
    df = materialize(spark.range(3))
    assert df.count() == 3
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in df.inputFiles()
    )


def test_temporary_tables_removes_only_tables_created_in_context(spark):
    before = materialize(spark.range(1)).inputFiles()[0]
    with temporary_tables(spark):
        inside = materialize(spark.range(1)).inputFiles()[0]
    after = materialize(spark.range(1)).inputFiles()[0]
    assert [filesystem.exists(spark, f) for f in (before, inside, after)] == [
        True,
        False,
        True,
    ]
