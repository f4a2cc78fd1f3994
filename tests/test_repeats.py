"""Rows told apart by whether their key repeats."""

from __future__ import annotations

from playlog.operators.repeats import repeated_hashes, with_hashes, without_hashes

KEYS = ["a", "b"]


def test_only_repeated_keys_are_set_apart(spark):
    rows = spark.createDataFrame([("x", 1, 1), ("x", 1, 2), (None, 2, 3), ("y", None, 4), ("z", 5, 5)], "a string, b int, v int")
    earlier = spark.createDataFrame([(None, 2), ("w", 9), ("w", 9)], "a string, b int")
    alone = repeated_hashes(rows, KEYS)
    assert {r.v for r in with_hashes(rows, KEYS, alone).collect()} == {1, 2}
    both = repeated_hashes(rows, KEYS, earlier)
    assert {r.v for r in with_hashes(rows, KEYS, both).collect()} == {1, 2, 3}
    assert {r.v for r in without_hashes(rows, KEYS, both).collect()} == {4, 5}
