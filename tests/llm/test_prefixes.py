"""The prefix trie of conversations against one built turn by turn."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from playlog.llm import prefixes

SCHEMA = "conv_id long, messages array<struct<role:string,text:string>>, depth string"


def trie_by_turns(conversations: list[tuple[int, list]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, messages in conversations:
        path = tuple((role or "", text or "") for role, text in messages or [])
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
        ends[path].append(conv_id)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def below(path: tuple) -> tuple[int, int]:
        under = [below(child) for child in children[path]]
        own = (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        return sum(u[0] for u in under) or 1, own + sum(u[1] for u in under)

    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), *below(p), digest(ends[p])) for p, m in members.items()}


def found(spark, conversations) -> list[tuple]:
    df = spark.createDataFrame([(c, m, "clash") for c, m in conversations], SCHEMA)
    return [tuple(r) for r in prefixes.prefix_trie(df).collect()]


class settings(dict):
    """Session settings as a dictionary, so that a test can change them for its time."""

    def __init__(self, spark):
        self.conf = spark.conf
        super().__init__()

    def __setitem__(self, name, value):
        self.conf.set(name, value)

    def __delitem__(self, name):
        self.conf.unset(name)


@pytest.mark.parametrize("block", [1, 2, 7, 1 << 14])
def test_trie_equals_one_built_by_turns(spark, monkeypatch, block):
    # Chats made up for the test.
    work = prefixes._blocks

    def small_blocks(batches):
        prefixes.BLOCK = block
        return work(batches)

    monkeypatch.setattr(prefixes, "_blocks", small_blocks)
    monkeypatch.setitem(settings(spark), "spark.sql.adaptive.coalescePartitions.enabled", "false")
    random = np.random.default_rng(block)
    conversations = [(int(i), [(["user", "assistant", None][d % 3], ["yes", "no", "", None, "é" * 9][random.integers(0, 1 + (i + d) % 5)]) for d in range(random.integers(0, 7))]) for i in random.permutation(300)]
    conversations += [(1000 + i, [("user", "same"), ("assistant", "words")]) for i in range(50)] + [(5000 + 4096 * i, None) for i in range(3)]
    conversations += [(7000, [("user", "long")] * 3000), (7001, [("user", "long")] * 2990 + [("user", "end")]), (7002, [("us", "er1")]), (7003, [("user", "1")])]
    rows = found(spark, conversations)
    assert len(rows) == len(set(rows))
    short = [c for c in conversations if c[0] not in (7000, 7001)]
    expected = trie_by_turns(short)
    top = max(expected, key=lambda r: r[3])
    # The long chats add one chain to the root; all else stays.
    assert expected - {top} <= set(rows)
    root = next(r for r in rows if r[1] == 0)
    shared = 4 * 2990
    assert root == (top[0], 0, None, top[3] + 2, top[4] + 1, top[5] + 2, top[6] + shared, top[7])
    chain = [r for r in rows if r[0] in (7000, 7001)]
    assert len(chain) == 3001 and len(rows) == len(expected) + 3001
    assert sorted(r[6] for r in chain)[-1] == shared


def test_odd_tables(spark):
    empty = hashlib.sha256(b"").hexdigest()
    assert found(spark, []) == []
    one = hashlib.sha256(b"3,4").hexdigest()
    assert found(spark, [(3, []), (4, None), (None, [("a", "b")])]) == [(3, 0, None, 2, 0, 1, 0, one)]
    twice = [(3, [("a", "bc")]), (3, [("a", "bc")])]
    assert set(found(spark, twice)) == {(3, 0, None, 2, 1, 1, 2, empty), (3, 1, 3, 2, 0, 1, 2, hashlib.sha256(b"3,3").hexdigest())}


def test_range_minima():
    random = np.random.default_rng(2)
    values = random.integers(0, 50, 200)
    table = prefixes.RangeMinima(values)
    begin = random.integers(0, 199, 500)
    end = begin + 1 + random.integers(0, 200 - begin)
    assert table.least(begin, end).tolist() == [values[b:e].min() for b, e in zip(begin, end, strict=True)]
