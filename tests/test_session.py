"""Session helpers."""

from __future__ import annotations

import pytest

from playpulse.session import checkpoint_root, run_concurrently


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, value, master):
        self.value, self.master = value, master

    def getCheckpointDir(self):
        return self.value

    def setCheckpointDir(self, folder):
        self.value = folder


class _Session:
    def __init__(self, conf_value, context_value, master="spark://host:7077"):
        self.conf = _Conf(conf_value)
        self.sparkContext = _Context(context_value, master)


def test_checkpoint_root_reads_the_session_setting():
    assert checkpoint_root(_Session("/shared/ckpt/", None)) == "/shared/ckpt"
    assert checkpoint_root(_Session(None, "hdfs://nn/ckpt/abc")) == "hdfs://nn/ckpt/abc"


@pytest.mark.parametrize("master", ["spark://host:7077", "yarn", "local-cluster[3,2,1024]"])
def test_checkpoint_root_refuses_to_guess_on_a_cluster(master):
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session(None, None, master))


def test_checkpoint_root_of_one_process_is_made_once():
    session = _Session(None, None, "local[4]")
    assert checkpoint_root(session) == checkpoint_root(session) == session.sparkContext.value


def test_run_concurrently_returns_in_order_and_raises():
    assert run_concurrently(lambda: 1, lambda: 2, lambda: 3) == [1, 2, 3]

    def boom():
        raise ValueError("step failed")

    with pytest.raises(ValueError):
        run_concurrently(lambda: 1, boom)
