from unittest import mock

import pytest

from footfall.workspace import new_folder, shared_folder


def session_without_folder(master: str, configured_dir: str | None = None) -> mock.Mock:
    session = mock.Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = configured_dir
    return session


def test_new_folder_returns_unique_paths_under_checkpoint_dir(spark):
    first_path = new_folder(spark, "report")
    second_path = new_folder(spark, "report")
    assert first_path != second_path
    assert first_path.startswith(spark.sparkContext.getCheckpointDir())


def test_shared_folder_uses_configured_checkpoint_dir():
    session = session_without_folder("yarn", "hdfs:///shared")
    shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session_without_folder(master))
