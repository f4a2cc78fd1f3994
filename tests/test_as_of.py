"""Snapshots of a change log, and reports restored from them."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from playlog.sinks import changelog
from playlog.workspace import new_folder


def _table(spark, log, upto=None):
    return {r.key: r.value for r in changelog.latest(changelog.committed(spark, log, upto=upto), ["key"]).collect()}


def _add(spark, log, batch_id, **values):
    rows = [(k, v, v is None, 0) for k, v in values.items()]
    changelog.append_batch(spark.createDataFrame(rows, "key string, value long, _deleted boolean, _order int"), log, batch_id)


def test_reads_start_from_the_last_snapshot(spark):
    log = new_folder(spark, "log")
    _add(spark, log, 0, a=1, b=2, c=3)
    _add(spark, log, 1, a=5, b=None)
    changelog.write_snapshot(spark, log, ["key"])
    assert _table(spark, log) == {"a": 5, "c": 3}
    _add(spark, log, 2, b=7, c=None)
    _add(spark, log, 1, a=5, b=None)  # a batch run again after its snapshot
    assert _table(spark, log) == {"a": 5, "b": 7}
    assert _table(spark, log, 1) == {"a": 5, "c": 3}
    assert _table(spark, log, 0) == {"a": 1, "b": 2, "c": 3}
    read = {f.split("batch_id=")[1][:1] for f in changelog.committed(spark, log).inputFiles()}
    assert read == {"1", "2"}
    assert all("attempt=s" in f for f in changelog.committed(spark, log).inputFiles() if "batch_id=1" in f)


def test_a_stop_during_a_snapshot_loses_nothing(spark, monkeypatch):
    log = new_folder(spark, "log")
    _add(spark, log, 0, a=1)
    _add(spark, log, 1, b=2)
    write = changelog.write_attempt

    def stop(*args):
        write(*args)
        raise KeyboardInterrupt

    monkeypatch.setattr(changelog, "write_attempt", stop)
    with pytest.raises(KeyboardInterrupt):
        changelog.snapshot_when_due(spark, log, ["key"], every=2)
    monkeypatch.setattr(changelog, "write_attempt", write)
    assert _table(spark, log) == {"a": 1, "b": 2}
    changelog.snapshot_when_due(spark, log, ["key"], every=2)
    changelog.snapshot_when_due(spark, log, ["key"], every=2)
    assert len(changelog._needed(changelog._commits(spark, log), None, True)) == 1
    assert _table(spark, log) == {"a": 1, "b": 2}


def test_days_merged_together_cannot_be_told_apart(spark):
    log = new_folder(spark, "log")
    changelog.append_batch(spark.createDataFrame([("a", 1)], "key string, value long"), log, 9, covers=[7, 8])
    with pytest.raises(ValueError, match="together"):
        changelog.committed(spark, log, upto=8)
