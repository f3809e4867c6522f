"""Where jobs keep their tables."""

import pytest

from strata import session


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        raise AssertionError(f"core setting {key} must not be changed")


class _Context:
    def __init__(self):
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, d):
        self.dir = "file:" + d


class _Cluster(_Context):
    master = "spark://host:7077"


class _Spark:
    def __init__(self, values):
        self.conf = _Conf(values)
        self.sparkContext = _Context()


def test_uses_the_configured_checkpoint_folder():
    s = _Spark({"spark.checkpoint.dir": "hdfs://nn/shared/cp/"})
    assert session.checkpoint_dir(s) == "hdfs://nn/shared/cp"
    assert session.lake_root(s) == "hdfs://nn/shared/cp/strata-lake"


def test_lake_setting_wins():
    s = _Spark({"spark.checkpoint.dir": "/cp", session.LAKE_CONF: "s3a://bucket/lake/"})
    assert session.lake_root(s) == "s3a://bucket/lake"


def test_local_fallback_is_created_once():
    s = _Spark({})
    s.sparkContext.master = "local[4]"
    first = session.checkpoint_dir(s)
    assert first.startswith("file:") and session.checkpoint_dir(s) == first
    assert session.new_run_folder(s, "job") != session.new_run_folder(s, "job")


def test_a_cluster_needs_a_shared_folder():
    s = _Spark({})
    s.sparkContext = _Cluster()
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.checkpoint_dir(s)
