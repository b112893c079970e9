import os

import pytest

import streamgraph.session as session


def test_materialize_writes_under_checkpoint_folder(spark):
    df = spark.range(10).withColumnRenamed("id", "x")
    out = session.materialize(df, "numbers")
    assert sorted(r.x for r in out.collect()) == list(range(10))
    files = out.inputFiles()
    root = spark.conf.get("spark.checkpoint.dir")
    assert files and all(os.path.join(root, "tables").split("://")[-1] in f for f in files)


def test_materialize_without_folder_fails_clearly(spark, monkeypatch):
    monkeypatch.setattr(session, "checkpoint_root", lambda s: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.materialize(spark.range(3), "numbers")


def test_build_session_applies_settings(spark):
    before = {k: spark.conf.get(k, None) for k in session.RECOMMENDED_CONF}
    try:
        s = session.build_session()
        for key, value in session.RECOMMENDED_CONF.items():
            assert s.conf.get(key) == value
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
