"""Where write jobs put their files."""

from __future__ import annotations

import pytest

from donorscore.session import job_dir, work_dir


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _RemoteSession:
    """Stands in for a session without a SparkContext handle (a remote client)."""

    def __init__(self, values):
        self.conf = _Conf(values)

    @property
    def sparkContext(self):
        raise AttributeError("no context on a remote client")


def test_configured_checkpoint_folder_is_used():
    session = _RemoteSession({"spark.checkpoint.dir": "hdfs://shared/ckpt/", "spark.master": "yarn"})
    assert work_dir(session) == "hdfs://shared/ckpt"


def test_cluster_without_a_shared_folder_refuses_to_write():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_dir(_RemoteSession({"spark.master": "yarn"}))


def test_local_session_gets_a_scratch_folder(tmp_path):
    assert work_dir(_RemoteSession({"spark.master": "local[2]"}))


def test_job_folders_are_keyed_by_source():
    session = _RemoteSession({"spark.checkpoint.dir": "/shared/ckpt"})
    first = job_dir(session, "donor_score", "/data/a")
    assert first == job_dir(session, "donor_score", "/data/a/")
    assert first != job_dir(session, "donor_score", "/data/b")
    assert first.startswith("/shared/ckpt/donor_score/")


def test_the_test_session_has_a_work_folder(spark):
    assert work_dir(spark)
