"""Where jobs keep state when the session names a shared folder, or none."""

import os
import types

import pytest

from catalogflow import config


class Session:
    """Just the parts of a session that decide the folder."""

    def __init__(self, master, named=None):
        self.conf = types.SimpleNamespace(get=lambda key, default: named or default)
        self.sparkContext = self
        self.master = master
        self.used = None

    def getCheckpointDir(self):
        return self.used

    def setCheckpointDir(self, path):
        self.used = path


def test_named_folder_is_used():
    assert config.shared_dir(Session("yarn", "hdfs://host/flow/")) == "hdfs://host/flow"


def test_local_session_gets_one_temporary_folder():
    session = Session("local[4]")
    root = config.shared_dir(session)
    assert os.path.isdir(root)
    assert config.shared_dir(session) == root
    os.rmdir(root)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[3,2,3000]", "k8s://host"])
def test_cluster_without_folder_is_an_error(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        config.shared_dir(Session(master))
