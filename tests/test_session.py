"""Where jobs may keep shared files, and which settings a session leaves alone."""

from types import SimpleNamespace

import pytest

from civiclake import session
from civiclake.sources import scan


def fake(master):
    """A stand-in for a session on a cluster, which no test can start."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda folder: None)
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: default), sparkContext=context)


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "k8s://https://host", "local-cluster[2,1,1024]"])
def test_cluster_needs_a_shared_folder(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_root(fake(master))


def test_local_session_gets_a_folder():
    assert session.shared_root(fake("local[4]"))


def test_shuffle_partitions_are_left_to_spark(monkeypatch):
    settings = {}

    class Builder:
        def config(self, key, value):
            settings[key] = value
            return self

        def master(self, _):
            return self

        appName = master

        def getOrCreate(self):
            return SimpleNamespace(sparkContext=SimpleNamespace(setLogLevel=lambda level: None))

    monkeypatch.setattr(session, "SparkSession", SimpleNamespace(builder=Builder()))
    session.build_session()
    assert "spark.sql.shuffle.partitions" not in settings
    session.build_session(shuffle_partitions=4)
    assert settings["spark.sql.shuffle.partitions"] == "4"


@pytest.mark.parametrize("own, expected", [(None, scan.SPLIT), ("64m", "64m")])
def test_feeds_are_read_in_small_splits_unless_the_session_says_otherwise(own, expected):
    settings = {scan.SPLIT_CONF: own} if own else {}
    scan._bound_splits(SimpleNamespace(conf=SimpleNamespace(get=settings.get, set=settings.__setitem__)))
    assert settings[scan.SPLIT_CONF] == expected


@pytest.mark.parametrize("own", [None, "64m"])
def test_tasks_after_a_shuffle_are_bounded_unless_the_session_says_otherwise(own):
    size, number = scan.SHUFFLE_BOUNDS
    settings = {size: own} if own else {}
    scan._bound_splits(SimpleNamespace(conf=SimpleNamespace(get=settings.get, set=settings.__setitem__)))
    assert settings[size] == (own or "8m")
    assert int(settings[number]) == 1000
