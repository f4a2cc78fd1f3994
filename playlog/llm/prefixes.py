"""The prefix trie of conversations: every distinct beginning, with the conversations that share it.

Conversations are sorted by their turns, so those that share a beginning lie side by side.
The number of turns that neighbours share goes into a sparse table of range minima. Each
beginning then finds its first and last conversation by two binary searches of that table,
and its figures are differences of running sums between the two.

The sorted order is cut into blocks, each a small trie of its own. Only the beginnings at the
ends of a block can go on in the next one: their figures are added up over the blocks, and
what two neighbouring blocks both counted is taken off.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlog.llm.tables import saved

#: Most distinct conversations in a block, and turns from which a block is closed.
BLOCK, TURNS = 1 << 14, 1 << 18
#: Letters of a turn's digest.
DIGEST = 32
#: Conversations with the same turns whose ids are joined in one row, by ranges of ids.
IDS = 4096

SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODES = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
#: Nodes, those that may go on in another block having a key; and, with a path, the first and (with sizes) the last conversation of a task.
FOUND = f"{NODES}, key string, parent_key string, path string, sizes array<int>"


class RangeMinima:
    """The least value of any range, from a table of the minima of all ranges of 1, 2, 4, ... values."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 ** len(self.levels) <= len(values):
            last, step = self.levels[-1], 2 ** (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-step], last[step:]))

    def least(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The least value from ``begin`` up to, but not including, ``end``."""
        level, out = np.frexp(end - begin)[1] - 1, np.empty(len(begin), self.levels[0].dtype)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self.levels[k][begin[at]], self.levels[k][end[at] - 2**k])
        return out

    def extents(self, at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How far to the left and right of row ``at`` all rows share ``depth`` turns with it.

        The values are what each row shares with the next. Both ends are found by halving steps.
        """
        first, last = at.copy(), at.copy()
        for k in reversed(range(len(self.levels))):
            level, step = self.levels[k], 2**k
            if not len(level):
                continue
            left = first - step
            first = np.where((left >= 0) & (level[np.maximum(left, 0)] >= depth), left, first)
            right = (last + step <= len(self.levels[0])) & (level[np.minimum(last, len(level) - 1)] >= depth)
            last = np.where(right, last + step, last)
        return first, last


def _keys(path: str) -> list[str]:
    """A key for each beginning of a conversation, the empty one included."""
    running = hashlib.blake2b(digest_size=16)
    keys = [running.hexdigest()]
    for at in range(0, len(path), DIGEST):
        running.update(path[at : at + DIGEST].encode())
        keys.append(running.hexdigest())
    return keys


def _shared(path: str, other: str) -> int:
    """The number of turns that two conversations begin with alike."""
    low, high = 0, min(len(path), len(other)) // DIGEST
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if path[: middle * DIGEST] == other[: middle * DIGEST] else (low, middle - 1)
    return low


def _batch(**columns: Iterable) -> pa.RecordBatch:
    """Rows of ``FOUND``; columns that aren't given are null."""
    kinds = {name: {"long": pa.int64(), "string": pa.string()}.get(kind, pa.list_(pa.int32())) for name, kind in (f.split() for f in FOUND.split(", "))}
    rows = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([pa.array(columns[n], k) if n in columns else pa.nulls(rows, k) for n, k in kinds.items()], list(kinds))


def _counted_twice(path: str, sizes: list[int], following: str) -> pa.RecordBatch:
    """What to take off the beginnings that go on from one block, which ends with ``path``, to the next, which starts with ``following``."""
    depth = _shared(path, following)
    chars = np.cumsum([0, *sizes[:depth]])
    before = np.concatenate([[0], chars[:-1]])
    inner = np.arange(depth + 1) < depth
    leaf = int(depth * DIGEST == len(path))
    return _batch(key=_keys(path[: depth * DIGEST]), n_convs=np.zeros(depth + 1, np.int64), n_children=-inner.astype(np.int64), n_leaves=np.full(depth + 1, -leaf), saved_tokens=chars[-1] - before)


def _block_nodes(paths: list[str], sizes: list[list[int]], counts: list[int], ids: list[int], ends: list[str]) -> pa.RecordBatch:
    """The trie of one block of sorted, distinct conversations."""
    n, count, smallest = len(paths), np.array(counts, np.int64), RangeMinima(np.array(ids, np.int64))
    length = np.fromiter(map(len, sizes), np.int64, n)
    start = np.concatenate([[0], np.cumsum(length)])
    turns = np.frombuffer("".join(paths).encode(), f"S{DIGEST}") if start[-1] else np.empty(0, f"S{DIGEST}")
    chars = np.concatenate([[0], np.cumsum(np.fromiter((s for row in sizes for s in row), np.int64, start[-1]))])

    shared, alike = np.zeros(n - 1, np.int64), np.arange(n - 1)
    while len(alike):
        depth = shared[alike[0]]
        alike = alike[(length[alike] > depth) & (length[alike + 1] > depth)]
        alike = alike[turns[start[alike] + depth] == turns[start[alike + 1] + depth]]
        shared[alike] += 1

    first_new = np.concatenate([[-1], shared]) + 1  # each row brings the beginnings longer than what it shares with the row before
    new = length - first_new + 1
    row = np.repeat(np.arange(n), new)
    depth = np.arange(len(row)) - np.repeat(np.cumsum(new) - new, new) + first_new[row]
    table = RangeMinima(shared)
    first, last = table.extents(row, depth)
    above_first, above_last = table.extents(row, np.maximum(depth - 1, 0))

    running = lambda values: np.concatenate([[0], np.cumsum(values)])
    between = lambda sums: sums[last + 1] - sums[first]
    leaves = running(np.append(shared < length[:-1], True))
    all_chars = running(count * (chars[start[1:]] - chars[start[:-1]]))
    new_chars = running(chars[start[1:]] - chars[start[:-1] + np.maximum(first_new - 1, 0)])
    above = chars[start[row] + np.maximum(depth - 1, 0)] - chars[start[row]]
    n_convs = between(running(count))
    once = chars[start[first + 1]] - chars[start[first]] - above + new_chars[last + 1] - new_chars[first + 1]
    order = np.sort(shared * n + np.arange(n - 1))  # the rows that share a given depth with the next, by depth
    branches = np.searchsorted(order, depth * n + last) - np.searchsorted(order, depth * n + first)

    keys = _keys(paths[0]), _keys(paths[-1])
    key = lambda at, to, depths: [keys[0][d] if a == 0 else keys[1][d] if b == n - 1 else None for a, b, d in zip(at.tolist(), to.tolist(), depths.tolist(), strict=True)]
    open_above = key(above_first, above_last, np.maximum(depth - 1, 0))
    parents = smallest.least(above_first, above_last + 1)
    return _batch(
        conv_id=smallest.least(first, last + 1),
        depth=depth,
        parent_conv_id=pa.array(parents, mask=depth == 0),
        n_convs=n_convs,
        n_children=branches + (length[first] > depth),
        n_leaves=between(leaves),
        saved_tokens=between(all_chars) - n_convs * above - once,
        ends_sha256=[ends[i] if long == d else None for i, long, d in zip(first.tolist(), length[first].tolist(), depth.tolist(), strict=True)],
        key=key(first, last, depth),
        parent_key=[k if d else None for k, d in zip(open_above, depth.tolist(), strict=True)],
    )


def _distinct(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, list[int], int, int, str]]:
    """Each distinct conversation with its turns' sizes, number of copies, smallest id and digest of all ids, from rows sorted by path and id."""
    path = None
    for batch in batches:
        for now, sizes, count, smallest, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if now != path:
                if path is not None:
                    yield path, kept, copies, least, digest.hexdigest()
                path, kept, copies, least, digest = now, sizes, 0, smallest, hashlib.sha256()
            digest.update((("," if copies else "") + ids).encode())
            copies, least = copies + count, min(least, smallest)
    if path is not None:
        yield path, kept, copies, least, digest.hexdigest()


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tries of a task's blocks, and its first and last conversation."""
    held, turns, before, first = [], 0, None, True
    for row in _distinct(batches):
        if len(held) == BLOCK or turns > TURNS:
            yield _block_nodes(*zip(*held, strict=True))
            before, held, turns = held[-1], [], 0
        if before:
            yield _counted_twice(before[0], before[1], row[0])
            before = None
        if first:
            yield _batch(path=[row[0]])
            first = False
        held.append(row)
        turns += len(row[1])
    if held:
        yield _block_nodes(*zip(*held, strict=True))
        yield _batch(path=[held[-1][0]], sizes=[held[-1][1]])


def _between_tasks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, sizes, following in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            yield _counted_twice(path, sizes, following)


def _digest(message: Column) -> Column:
    """A digest of one turn. The length of the role keeps its end apart from the text."""
    role, text = F.coalesce(message["role"], F.lit("")), F.coalesce(message["text"], F.lit(""))
    return F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the ``messages`` (role, text) of conversations, the empty one included.

    ``conv_id`` is the smallest id of the conversations that begin so and ``parent_conv_id`` that
    of the beginning one turn shorter; ``depth`` counts turns, ``n_convs`` conversations,
    ``n_children`` the beginnings one turn longer, and ``n_leaves`` those below that go on
    no further. ``saved_tokens`` is what storing each turn below once saves, in characters.
    ``ends_sha256`` is the digest of the ids, ascending, of the conversations that end there.

    Null roles and texts are empty; null messages are no turns; rows with a null ``conv_id``
    are left out. Repeated rows count each. An empty table gives no rows.
    """
    paths = conversations.where("conv_id is not null").select(
        F.coalesce(F.array_join(F.transform("messages", _digest), ""), F.lit("")).alias("path"),
        F.coalesce(F.transform("messages", lambda m: F.coalesce(F.length(m["text"]), F.lit(0))), F.array().cast("array<int>")).alias("sizes"),
        F.col("conv_id").cast("long").alias("conv_id"),
    )
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    copies = paths.groupBy("path", F.floor(F.col("conv_id") / IDS).alias("range")).agg(
        F.first("sizes").alias("sizes"), F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("smallest"), ids.alias("ids")
    )
    ordered = copies.repartitionByRange("path").sortWithinPartitions("path", "range")
    found = saved(ordered.select("path", "sizes", "n", "smallest", "ids").mapInArrow(_blocks, FOUND), "prefix-blocks")

    # One row or two for each task: the last conversation of one meets the first of the next.
    following = F.lead("path").over(Window.orderBy("path", F.col("sizes").isNotNull()))
    borders = found.where("path is not null").select("path", "sizes", following.alias("next")).where("sizes is not null and next is not null")
    nodes = found.where("path is null").drop("path", "sizes")
    shared = nodes.where("key is not null").unionByName(borders.mapInArrow(_between_tasks, FOUND).drop("path", "sizes"))
    whole = shared.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"),
        F.max("depth").alias("depth"),
        *(F.sum(c).alias(c) for c in SUMS),
        F.max("ends_sha256").alias("ends_sha256"),
        F.max("parent_key").alias("parent_key"),
    )
    whole = saved(whole, "prefix-borders")

    columns = ["conv_id", "depth", "parent_conv_id", *SUMS, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")]
    inside = nodes.where("key is null")
    below = inside.where("parent_key is not null").drop("key", "parent_conv_id").unionByName(whole.where("depth > 0").drop("key"))
    above = whole.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    root = whole.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return inside.where("parent_key is null").select(*columns).union(below.join(above, "parent_key").select(*columns)).union(root.select(*columns))
