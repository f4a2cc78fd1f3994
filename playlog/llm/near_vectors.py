"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

A learned rotation turns vectors into balanced binary codes. Codes are cut into
pieces, each with a table of its own. Where vectors share a piece, their whole codes are
compared first. Only vectors with another at a small Hamming distance are then sent
there and compared by their original components.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.llm.components import components
from playlog.llm.tables import meeting, saved
from playlog.llm.vectors import as_array, groups, unpacked

#: Cosine from which two vectors are linked.
SIMILAR = 0.9
#: Share of the pairs just at ``SIMILAR`` that may share no piece. Closer pairs are missed far less often.
MISSED = 0.02
#: Standard deviations above the Hamming distance expected at ``SIMILAR`` up to which vectors are compared.
MARGIN = 4
#: Distinct vectors from which the rotation is learned, chosen by a hash, and learning steps.
SAMPLE, STEPS = 4000, 30
#: Vectors of a bucket that are compared at once. Larger buckets are split into blocks, and all pairs of blocks compared.
BLOCK = 1024


def learn_rotation(sample: np.ndarray, bits: int, seed: int = 0) -> np.ndarray:
    """Directions whose signs are the bits of a code.

    Each rotation starts at random and alternates between taking the signs of the rotated
    sample and turning towards them. A vector has as many bits as components; for more
    bits, more rotations are learned.
    """
    random, made = np.random.default_rng(seed), []
    width = sample.shape[1]
    while len(made) * width < bits:
        rotation = np.linalg.qr(random.standard_normal((width, width)))[0]
        for _ in range(STEPS):
            u, _, v = np.linalg.svd(np.sign(sample @ rotation).T @ sample)
            rotation = (u @ v).T
        made.append(rotation)
    return np.hstack(made)[:, :bits]


def _units(rows: np.ndarray) -> np.ndarray:
    """Each row scaled to length 1, in double precision."""
    rows = rows.astype(np.float64)
    rows = rows / np.maximum(np.abs(rows).max(axis=1, keepdims=True), 1e-300)
    return rows / np.maximum(np.sqrt((rows * rows).sum(axis=1, keepdims=True)), 1e-300)


def _codes(group: pa.Table) -> np.ndarray:
    return np.asarray(group.column("codes").combine_chunks().flatten()).reshape(group.num_rows, -1)


def _met_first(near: np.ndarray, group: pa.Table, codes: np.ndarray) -> np.ndarray:
    """Of the ``near`` pairs in a bucket, those that share no earlier table's bucket and, between two blocks, lie in both."""
    t, low, high = (group.column(c)[0].as_py() for c in ("t", "low", "high"))
    np.fill_diagonal(near, False)
    if low != high:
        block = np.asarray(group.column("block"))
        near &= block[:, None] != block
    a, b = np.nonzero(near)
    earlier = (codes[a, :t] == codes[b, :t]).any(axis=1)
    near[a[earlier], b[earlier]] = False
    return near


def hamming_near(coded: DataFrame, piece: int) -> DataFrame:
    """Where vectors meet others with a similar code: ``id`` and the bucket (``t``, ``piece``) and blocks to send it to.

    ``coded`` has ``id`` and ``codes``, pieces of ``piece`` bits. Two vectors are to meet in the
    first table that has them in one bucket.
    """
    listed = coded.select("id", F.posexplode("codes").alias("t", "piece"))
    large = listed.groupBy("t", "piece").count().where(F.col("count") > BLOCK)
    split = listed.join(large, ["t", "piece"]).groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("t", F.ceil(F.col("count") / BLOCK).cast("int")))).alias("split"))
    sent = coded.join(split, "id", "left").select("*", F.posexplode("codes").alias("t", "piece"))
    together = meeting(sent.withColumn("blocks", F.coalesce(F.col("split")[F.col("t")], F.lit(1))).drop("split"), ["t", "piece"], "id")
    differ = math.acos(SIMILAR) / math.pi
    keys = ["t", "piece", "low", "high", "block", "id"]

    def similar(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for group in groups(batches, 4):
            if group.num_rows > 1:
                codes = _codes(group)
                signs = ((codes[:, :, None] >> np.arange(piece)) & 1).reshape(len(codes), -1).astype(np.float32) * 2 - 1
                bits = signs.shape[1]
                most = bits * differ + MARGIN * math.sqrt(bits * differ * (1 - differ))
                near = _met_first(signs @ signs.T >= bits - 2 * most, group, codes)
                if near.any():
                    found.append(group.select(keys).filter(pa.array(near.any(axis=1))))
            if len(found) >= 1000:
                yield from pa.concat_tables(found).combine_chunks().to_batches()
                found = []
        if found:
            yield from pa.concat_tables(found).combine_chunks().to_batches()

    return together.mapInArrow(similar, "t int, piece int, low int, high int, block int, id long")


def near_duplicates(df: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Links and components of vectors with a cosine of at least 0.9.

    Returns one row per row of ``df``: ``vec_id``, ``n_links`` (other vectors linked with it),
    ``component_id`` (smallest id reachable by links) and ``kept`` (whether that is its own).
    Null, empty and zero vectors and those with null or non-finite components link with
    nothing. Equal vectors are compared once and count each. Vectors of different length
    are compared as if filled up with zeros.
    """
    # Vectors travel as they came, single precision taking half the room of double.
    kind = np.float32 if df.select(vector).dtypes[0][1] == "array<float>" else np.float64

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, whole = as_array(batch.column(1), kind)
            whole &= (rows != 0).any(axis=1)
            values = pa.array([row.tobytes() if w else None for row, w in zip(rows, whole, strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), values], ["vec_id", "v"])

    rows = saved(df.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>")).mapInArrow(pack, "vec_id long, v binary"), "vectors")
    distinct = rows.where("v is not null").groupBy("v").agg(F.min("vec_id").alias("first"), F.count("*").alias("n"))
    distinct = saved(distinct.withColumn("id", F.monotonically_increasing_id()), "distinct")
    total = distinct.count()
    sample = [bytes(r.v) for r in distinct.orderBy(F.xxhash64("v"), "id").limit(SAMPLE).select("v").collect()]
    if not sample:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    piece = min(30, max(4, round(math.log2(total)) - 4))
    agree = (1 - math.acos(SIMILAR) / math.pi) ** piece
    tables = math.ceil(math.log(MISSED) / math.log(1 - agree))
    rotation = learn_rotation(_units(unpacked(pa.array(sample, pa.binary()), kind)), piece * tables)

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _units(unpacked(batch.column(1), kind))
            width = min(v.shape[1], len(rotation))
            bits = (v[:, :width] @ rotation[:width] > 0).reshape(len(v), tables, piece)
            codes = bits @ (1 << np.arange(piece, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(codes.astype(np.int32)), pa.list_(pa.int32()))], ["id", "v", "n", "codes"])

    coded = saved(distinct.select("id", "v", "n").mapInArrow(code, "id long, v binary, n long, codes array<int>"), "codes")

    candidates = saved(hamming_near(coded.select("id", "codes"), piece), "hamming-near")
    meet = ["t", "piece", "low", "high"]
    together = candidates.join(coded, "id").select(*meet, "block", "id", "v", "n", "codes").repartition(*meet).sortWithinPartitions(*meet)

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, counts, leads = [], [], []
        for group in groups(batches, 4):
            if group.num_rows > 1:
                v = _units(unpacked(group.column("v"), kind))
                n, own = (np.asarray(group.column(c)) for c in ("n", "id"))
                near = _met_first(v @ v.T >= SIMILAR, group, _codes(group))
                if not near.any():
                    continue
                linked = np.flatnonzero(near.any(axis=1))
                near = near[np.ix_(linked, linked)]
                lead, before = own[linked], None
                while before is None or (lead != before).any():
                    before = lead
                    lead = np.minimum(lead, np.where(near, lead, np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max))
                ids.append(own[linked])
                counts.append(near @ n[linked])
                leads.append(lead)
            if len(ids) >= 1000:
                yield _found(ids, counts, leads)
                ids, counts, leads = [], [], []
        yield _found(ids, counts, leads)

    found = saved(together.mapInArrow(link, "id long, links long, lead long"), "vector-links")
    classes = components(found.select(F.col("id").alias("a"), F.col("lead").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = distinct.join(links, "id", "left").join(classes, "id", "left").withColumn("component", F.coalesce("component", "id"))
    first = named.groupBy("component").agg(F.min("first").alias("component_id"))
    known = named.join(first, "component").select("v", "component_id", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(known, "v", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")
    )


def _found(ids: list, counts: list, leads: list) -> pa.RecordBatch:
    columns = [np.concatenate([*x, np.empty(0, np.int64)]).astype(np.int64) for x in (ids, counts, leads)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "links", "lead"])
