"""Exact search for the highest inner products, by a Voronoi partitioning.

Queries and vectors are grouped by their nearest pivot. A group of queries lies within
a radius of its pivot, which bounds the scores of any vector with all of them. The best
lower bounds show a score that each query of the group surely reaches with enough
vectors. A vector is sent only to query groups that it could still serve, and a query
only to vector groups that could hold such vectors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlog.llm.tables import saved
from playlog.llm.vectors import as_array, groups, packed, unpacked

#: Fewest and most pivots. Between them there is one for each ``BLOCK`` vectors, chosen by a hash.
PIVOTS, MOST_PIVOTS = 64, 4096
#: Most vectors, and about as many queries, that a task compares at once. Larger groups are split, small query groups share a task.
BLOCK = 4096
#: Vectors whose bounds are worked out at once.
SLICE = 1024
#: Components are multiplied by this and rounded down.
SCALE = 256


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers: in doubles where their sums can't pass 2**53."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if most < 2**53:
        return (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(np.int64)
    return queries @ vectors.T


def _fit(a: np.ndarray, width: int) -> np.ndarray:
    return np.pad(a, ((0, 0), (0, max(0, width - a.shape[1]))))


def _bounds(v: np.ndarray, pivots: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of each vector's scores within ``radius`` of each pivot: pivots by vectors."""
    width = max(v.shape[1], pivots.shape[1])
    v, p = _fit(v, width), _fit(pivots, width)
    middle = p @ v.T
    reach = radius[:, None] * np.sqrt((v * v).sum(axis=1))
    slack = 1e-9 * (np.abs(middle) + reach) + 1e-6
    return middle - reach - slack, middle + reach + slack


def _neighbouring(pivots: np.ndarray) -> list[int]:
    """An order of the pivots in which each is followed by the nearest of the rest."""
    at, left, order = 0, np.ones(len(pivots), bool), []
    while True:
        order.append(at)
        left[at] = False
        if not left.any():
            return order
        at = int(np.argmin(np.where(left, ((pivots - pivots[at]) ** 2).sum(axis=1), np.inf)))


def _scaled(df: DataFrame, queries: Column, key: str, vector: str) -> DataFrame:
    def scale(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, whole = as_array(batch.column(2))
            ints = np.floor(rows * SCALE).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), packed(ints)], ["id", "asks", "v"]).filter(pa.array(whole))

    chosen = df.select(F.col(key).cast("long").alias("id"), F.coalesce(queries, F.lit(False)).alias("asks"), F.col(vector).cast("array<double>"))
    return saved(chosen.mapInArrow(scale, "id long, asks boolean, v binary").withColumn("row", F.monotonically_increasing_id()), "scaled")


def gathered(rows: DataFrame, k: int) -> DataFrame | None:
    """Queries and the vectors that may be among their ``k`` best, keyed by the task that compares them; None without queries.

    ``near`` and ``part`` name a group of vectors, ``share`` one of queries.
    """
    count = min(MOST_PIVOTS, max(PIVOTS, rows.count() // BLOCK))
    chosen = rows.orderBy(F.xxhash64("v"), "row").limit(count).collect()
    if not chosen:
        return None
    pivots = unpacked(pa.array([bytes(r.v) for r in chosen], pa.binary()), np.int64).astype(np.float64)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _fit(unpacked(batch.column(2), np.int64).astype(np.float64), pivots.shape[1])
            p = _fit(pivots, v.shape[1])
            near = np.argmax(v @ p.T - (p * p).sum(axis=1) / 2, axis=1)
            away = np.sqrt(((v - p[near]) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near.astype(np.int32)), pa.array(away)], [*batch.schema.names, "near", "away"])

    placed = saved(rows.mapInArrow(assign, "id long, asks boolean, v binary, row long, near int, away double"), "placed")
    asking = F.count_if("asks").alias("asking"), F.max(F.when(F.col("asks"), F.col("away"))).alias("reach")
    summary = placed.groupBy("near").agg(F.count("*").alias("n"), F.max("away").alias("radius"), *asking).orderBy("near").collect()
    near, sizes, radius = (np.array([r[i] for r in summary]) for i in range(3))
    parts = np.zeros(len(pivots), int)
    parts[near] = -(-sizes // BLOCK)

    # Query groups in an order that keeps neighbours together, laid end to end and cut into shares of BLOCK queries.
    groups_asking = [r for r in summary if r.asking]
    if not groups_asking:
        return None
    groups_asking = [groups_asking[i] for i in _neighbouring(pivots[[r.near for r in groups_asking]])]
    cells = np.array([r.near for r in groups_asking])
    reach = np.array([r.reach for r in groups_asking])
    ends = np.cumsum([r.asking for r in groups_asking])
    starts = ends - [r.asking for r in groups_asking]
    cell_of = np.zeros(len(pivots), int)
    cell_of[cells] = np.arange(len(cells))

    def lower(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.empty((len(cells), 0))
        for batch in batches:
            v = unpacked(batch.column(0), np.int64).astype(np.float64)
            for at in range(0, len(v), SLICE):
                best = np.sort(np.hstack([best, _bounds(v[at : at + SLICE], pivots[cells], reach)[0]]), axis=1)[:, -k - 1 :]
        cell = np.repeat(np.arange(len(cells), dtype=np.int32), best.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(best.ravel())], ["cell", "low"])

    # One more than k vectors reach the score, as the query itself may be among them.
    by_low = Window.partitionBy("cell").orderBy(F.desc("low"))
    reached = placed.select("v").mapInArrow(lower, "cell int, low double").withColumn("_n", F.row_number().over(by_low)).where(F.col("_n") == k + 1)
    least = np.full(len(cells), -np.inf)
    for r in reached.collect():
        least[r.cell] = r.low

    shares = -(-int(ends[-1]) // BLOCK)
    begin = np.arange(shares) * BLOCK
    first = np.searchsorted(ends, begin, "right")
    last = np.searchsorted(starts, np.minimum(begin + BLOCK, ends[-1]), "left")
    borders = np.stack([first, last], axis=1).ravel()

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, SLICE) for whole in batches for at in range(0, whole.num_rows, SLICE)):
            v = unpacked(batch.column(2), np.int64).astype(np.float64)
            wanted = _bounds(v, pivots[cells], reach)[1] >= least[:, None]
            wanted = np.vstack([wanted, np.zeros(len(v), bool)])
            share, who = np.nonzero(np.logical_or.reduceat(wanted, borders, axis=0)[::2])
            sent = batch.take(pa.array(who))
            group, row = np.asarray(sent.column(4)), np.asarray(sent.column(3))
            yield _keyed(group, (row // 8) % parts[group], share, False, sent)

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, SLICE) for whole in batches for at in range(0, whole.num_rows, SLICE)):
            q = unpacked(batch.column(2), np.int64).astype(np.float64)
            cell = cell_of[np.asarray(batch.column(4))]
            mixed = np.asarray(batch.column(3)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            place = starts[cell] + np.floor((mixed >> np.uint64(11)).astype(np.float64) / 2.0**53 * (ends - starts)[cell])
            where, who = np.nonzero(_bounds(q, pivots[near], radius)[1] >= least[cell])
            split = parts[near[where]]
            part = np.concatenate([np.arange(n) for n in split] or [np.empty(0, int)])
            where, who = np.repeat(near[where], split), np.repeat(who, split)
            yield _keyed(where, part, place[who] // BLOCK, True, batch.take(pa.array(who)))

    keyed = "near int, part int, share int, asks boolean, id long, row long, v binary"
    return placed.where("asks").mapInArrow(send, keyed).union(placed.mapInArrow(spread, keyed))


def top_products(df: DataFrame, queries: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest scores for each row that ``queries`` selects.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product of the
    components scaled and rounded down. Ties go to the smaller id. Every row but the
    query's own is a candidate; rows with a repeated id count each. Vectors that are null,
    empty or hold null or non-finite components take no part; shorter vectors count as
    filled up with zeros.
    """
    compared = gathered(_scaled(df, queries, key, vector), k)
    if compared is None:
        return df.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    together = compared.repartition("near", "part", "share").sortWithinPartitions("near", "part", "share")

    def solve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, 3):
            asks = np.asarray(group.column("asks").combine_chunks())
            if not asks.any() or asks.all():
                continue
            v, ids, row = unpacked(group.column("v"), np.int64), np.asarray(group.column("id").fill_null(-(2**63))), np.asarray(group.column("row"))
            order = np.argsort(ids[~asks], kind="stable")
            data, data_ids, data_rows = v[~asks][order], ids[~asks][order], row[~asks][order]
            for begin in range(0, int(asks.sum()), 256):
                some = slice(begin, begin + 256)
                scores = _products(v[asks][some], data)
                own = row[asks][some][:, None] == data_rows
                best = np.argsort(np.where(own, np.iinfo(np.int64).max, -scores), axis=1, kind="stable")[:, :k]
                who = np.repeat(np.arange(len(best)), best.shape[1])
                best = best.ravel()
                keep = ~own[who, best]
                who, best = who[keep], best[keep]
                columns = [ids[asks][some][who], row[asks][some][who], data_ids[best], scores[who, best]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "row", "vec_id", "score"])

    best = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    found = together.mapInArrow(solve, "query_id long, row long, vec_id long, score long").withColumn("rank", F.row_number().over(best))
    known = lambda c: F.when(F.col(c) != -(2**63), F.col(c)).alias(c)
    return found.where(F.col("rank") <= k).select(known("query_id"), "rank", known("vec_id"), "score")


def _keyed(group: np.ndarray, part: np.ndarray, share: np.ndarray, asks: bool, rows: pa.RecordBatch) -> pa.RecordBatch:
    keys = [pa.array(x.astype(np.int32)) for x in (group, part, share)]
    named = [rows.column(rows.schema.get_field_index(n)) for n in ("id", "row", "v")]
    return pa.RecordBatch.from_arrays([*keys, pa.array(np.full(rows.num_rows, asks)), *named], ["near", "part", "share", "asks", "id", "row", "v"])
