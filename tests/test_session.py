"""Where jobs keep their files: the configured shared root, else fallbacks."""

from __future__ import annotations

import pytest

from logmill.session import run_dir, shared_root


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, conf=None, checkpoint=None):
        self.master, self._conf, self._checkpoint = master, _Conf(conf or {}), checkpoint

    def getConf(self):
        return self._conf

    def getCheckpointDir(self):
        return self._checkpoint

    def setCheckpointDir(self, path):
        self._checkpoint = path + "/job-1"


class _Session:
    def __init__(self, context):
        self.sparkContext = context


def test_configured_root_wins():
    spark = _Session(_Context("yarn", {"spark.checkpoint.dir": "hdfs://nn/shared/"},
                              "hdfs://other"))
    assert shared_root(spark) == "hdfs://nn/shared"
    assert run_dir(spark, "job").startswith("hdfs://nn/shared/logmill/job/")


def test_context_checkpoint_dir_is_used_next():
    spark = _Session(_Context("yarn", checkpoint="s3a://bucket/cp/job-0"))
    assert shared_root(spark) == "s3a://bucket/cp/job-0"


def test_cluster_without_setting_fails():
    with pytest.raises(RuntimeError):
        shared_root(_Session(_Context("yarn")))


def test_local_master_gets_a_fresh_folder():
    spark = _Session(_Context("local[2]"))
    root = shared_root(spark)
    assert root.endswith("/job-1") and "logmill-" in root
