"""Near-duplicate documents by weighted MinHash over word shingles.

Darts are thrown by hash at the area that a text's shingles cover, a shingle that
occurs n times covering n times the area. The earliest dart at each coordinate of the
signature stays. Two texts agree on a coordinate with the probability of their
weighted Jaccard similarity. Texts that agree on a whole band are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.llm.components import components
from playlog.llm.tables import looked_up, perhaps_in, saved
from playlog.llm.vectors import groups, unpacked

#: Words in a shingle, and the weighted Jaccard similarity from which texts are near duplicates.
WORDS, SIMILAR = 5, 0.8
#: Bands and coordinates in a band: at similarity 0.8, one pair in 20,000 agrees on no band.
BANDS, ROWS = 25, 5
#: Share of coordinates on which texts agree that are compared exactly: four deviations below ``SIMILAR``.
LIKELY = 0.65
#: Texts of a bucket that are compared at once.
BLOCK = 1024
#: Darts expected on a text: enough to reach every coordinate most of the time.
DARTS = BANDS * ROWS * (np.log(BANDS * ROWS) + 2)
#: Words remembered by a Python worker. Beyond that it forgets them all and starts anew.
REMEMBERED = 200_000
ODD = np.random.default_rng(0).integers(1, 2**62, 64).astype(np.uint64) * np.uint64(2) + np.uint64(1)


class _Words(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_WORDS = _Words()


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * ODD[0]
    x = (x ^ (x >> np.uint64(29))) * ODD[1]
    return x ^ (x >> np.uint64(32))


def shingles(text: str) -> np.ndarray:
    """A hash for each shingle of a text, the n-th of equal shingles having a hash of its own.

    Case and white space don't count. A text shorter than a shingle is one shingle; one
    without words has none.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(_WORDS.__getitem__, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    if not width:
        return hashes
    joined = sum(hashes[i : len(words) - width + 1 + i] * ODD[i + 2] for i in range(width))
    joined = np.sort(_mix(joined))
    again = np.flatnonzero(joined[1:] == joined[:-1]) + 1
    if len(again):
        at = np.arange(len(joined))
        starts = at.copy()
        starts[again] = 0
        joined = joined + (at - np.maximum.accumulate(starts)).astype(np.uint64) * ODD[8]
    return _mix(joined)


def signature(units: np.ndarray) -> np.ndarray:
    """The earliest dart at each coordinate.

    The darts on a shingle arrive at random intervals that follow from its hash. All that
    arrive within a given time are thrown; if they miss a coordinate, the time is doubled.
    """
    count, until = BANDS * ROWS, DARTS / len(units)
    while True:
        alive, time, times, darts, n = units, np.zeros(len(units)), [], [], 0
        while len(alive):
            n += 1
            dart = _mix(alive + np.uint64(n * int(ODD[9]) % 2**64))
            time = time - np.log(((dart >> np.uint64(11)).astype(np.float64) + 1) / 2.0**53)
            there = time < until
            alive, time = alive[there], time[there]
            times.append(time)
            darts.append(dart[there])
        arrived, dart = np.concatenate(times), np.concatenate(darts)
        dart = _mix(dart[np.argsort(arrived, kind="stable")] + ODD[10])
        hit, first = np.unique((dart >> np.uint64(33)) % np.uint64(count), return_index=True)
        if len(hit) == count:
            return dart[first]
        until *= 2


def bands(darts: np.ndarray) -> np.ndarray:
    """A key for each band of a signature."""
    rows = darts.reshape(BANDS, ROWS) * ODD[16 : 16 + ROWS]
    return _mix(rows.sum(axis=1) + np.arange(BANDS, dtype=np.uint64) * ODD[11]).view(np.int64)


def _sketched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        units = (shingles(text.as_py() or "") for text in batch.column(2))
        keys = pa.array([bands(signature(u)) if len(u) else None for u in units], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), keys], ["doc_id", "text_id", "bands"])


def _shingled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, darts, short = [], [], []
        for text in batch.column(1):
            units = shingles(text.as_py())
            earliest = signature(units)
            keys.append(bands(earliest))
            darts.append((earliest >> np.uint64(8)).astype(np.uint8).tobytes())
            short.append(np.unique((units >> np.uint64(16)).astype(np.uint32)).tobytes())
        columns = [batch.column(0), pa.array(keys, pa.list_(pa.int64())), pa.array(darts, pa.binary()), pa.array(short, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["text_id", "bands", "darts", "units"])


def _links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect the near duplicates within each pair of blocks of a bucket.

    All pairs are judged by their signatures, but for those that share an earlier band's
    bucket. Of the likely ones, those not yet connected are compared exactly.
    """
    found: list[tuple[int, int]] = []
    for group in groups(batches, 3):
        if group.num_rows < 2:
            continue
        ids, block = (group.column(c).to_pylist() for c in ("text_id", "block"))
        bucket, low, high = (group.column(c)[0].as_py() for c in ("bucket", "low", "high"))
        darts = unpacked(group.column("darts"), np.uint8)
        keys = np.array(group.column("bands").to_pylist(), np.int64)
        here = int(np.flatnonzero(keys[0] == bucket)[0])
        agree = np.zeros((len(ids), len(ids)), np.uint8)
        for column in darts.T:
            agree += column[:, None] == column
        likely = np.triu(agree >= LIKELY * BANDS * ROWS, 1)
        if low != high:
            likely &= np.not_equal.outer(block, block)
        a, b = np.nonzero(likely)
        new = ~(keys[a, :here] == keys[b, :here]).any(axis=1)
        a, b = a[new], b[new]
        best = np.argsort(-agree[a, b].astype(np.int16), kind="stable")
        units, root = [np.frombuffer(u.as_buffer(), np.uint32) for u in group.column("units")], list(range(len(ids)))
        for x, y in zip(a[best].tolist(), b[best].tolist(), strict=True):
            i, j = x, y
            while root[i] != i:
                root[i] = i = root[root[i]]
            while root[j] != j:
                root[j] = j = root[root[j]]
            if i != j:
                both = len(np.intersect1d(units[x], units[y], assume_unique=True))
                if both >= SIMILAR * (len(units[x]) + len(units[y]) - both):
                    root[j] = i
                    found.append((ids[x], ids[y]))
        if len(found) > 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found, strict=True)], ["a", "b"])
            found = []
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found, strict=True)], ["a", "b"])


def _without_repeats(members: DataFrame) -> DataFrame:
    """The buckets of ``members``, of those with the same texts only that of the earliest band.

    Close copies share most of their buckets, and one is enough to compare them. Sets of
    texts are told apart by their size and two 64-bit sums of their ids.
    """
    ids = {"low": F.bit_xor("text_id"), "high": F.bit_xor(F.xxhash64("text_id"))}
    sets = members.groupBy("bucket", "band", "count").agg(*(value.alias(name) for name, value in ids.items()))
    chosen = sets.groupBy("count", *ids).agg(F.min(F.struct("band", "bucket")).alias("of")).select("of.bucket")
    return saved(members.join(chosen, "bucket", "left_semi"), "distinct-buckets")


def _compared(dealt: DataFrame, units: DataFrame) -> DataFrame:
    """Links within each pair of blocks, ``low`` and ``high``, that the texts are dealt into."""
    pair = ["bucket", "low", "high"]
    together = dealt.select(*pair, "block", "text_id").join(units, "text_id").select(*pair, "block", "text_id", *units.columns[1:])
    return saved(together.repartition(*pair).sortWithinPartitions(*pair).mapInArrow(_links, "a long, b long"), "text-links")


def _classes(shared: DataFrame, units: DataFrame) -> DataFrame:
    """Connected texts: ``id`` and ``component``.

    A bucket of one block is compared as a whole. A larger one is dealt into blocks twice, at random,
    and each block compared within itself, which joins most variants of one text. Then only texts
    outside the bucket's largest component are compared with all others of the bucket.
    """
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    buckets = shared.select("text_id", "bucket", blocks.alias("blocks"))
    deals = buckets.withColumn("deal", F.explode(F.when(F.col("blocks") > 1, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
    block = F.pmod(F.xxhash64("text_id", "deal"), "blocks").cast("int") + F.col("deal") * F.col("blocks")
    links = _compared(deals.withColumns({"block": block, "low": block, "high": block}), units)
    found = components(links)
    large = buckets.where("blocks > 1")
    if large.isEmpty():
        return found

    named = saved(large.join(found, F.col("text_id") == F.col("id"), "left").select("bucket", "text_id", F.coalesce("component", "text_id").alias("component")), "large-buckets")
    parts = named.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    sizes = parts.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n"))
    apart = sizes.where("n > main.n").select(
        "bucket",
        F.col("main.component").alias("main"),
        F.ceil((F.col("n") - F.col("main.n")) / BLOCK).cast("int").alias("outer"),
        F.ceil(F.col("main.n") / BLOCK).cast("int").alias("inner"),
    )
    inside = F.col("component") == F.col("main")
    hashed = F.xxhash64("text_id")
    dealt = named.join(apart, "bucket").withColumn(
        "block", F.when(inside, F.col("outer") + F.pmod(hashed, "inner")).otherwise(F.pmod(hashed, "outer")).cast("int")
    )
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.when(inside, F.col("outer")).otherwise(F.col("outer") + F.col("inner")) - 1)))
    more = _compared(met.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}), units)
    return found if more.isEmpty() else components(links.union(more))


def near_duplicates(df: DataFrame) -> DataFrame:
    """The class of near duplicates of each document: ``doc_id``, ``text_id``, ``class_id``, ``class_text``.

    Documents are in one class if links of similarity 0.8 or more connect them. ``class_id``
    is the smallest ``doc_id`` of the class and ``class_text`` that document's ``text_id``, a
    hash of the text. A document without words is a class of its own.

    Equal texts are compared once. Within a bucket, two texts stay uncompared only if others
    connect them already, so no class is split.
    """
    texts = df.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    sketched = saved(texts.mapInArrow(_sketched, "doc_id long, text_id long, bands array<long>"), "sketches")
    distinct = sketched.where("bands is not null").groupBy("text_id").agg(F.min("doc_id").alias("first"), F.first("bands").alias("bands"))
    members = distinct.select("text_id", "first", F.posexplode("bands").alias("band", "bucket"))
    sizes = members.groupBy("bucket").count().where("count > 1")
    shared = _without_repeats(saved(members.join(sizes, "bucket"), "buckets"))

    wanted = shared.select("text_id", "first").distinct()
    likely = perhaps_in(texts, F.xxhash64("text_id", "doc_id"), wanted.select(F.xxhash64("text_id", "first"))).where("_perhaps")
    same = (likely["text_id"] == wanted["text_id"]) & likely["doc_id"].eqNullSafe(wanted["first"])
    compared = likely.join(wanted, same, "left_semi").select("text_id", "text").mapInArrow(_shingled, "text_id long, bands array<long>, darts binary, units binary")
    units = saved(compared.groupBy("text_id").agg(*(F.first(c).alias(c) for c in ("bands", "darts", "units"))), "shingles")
    linked = distinct.select("text_id", "first").join(_classes(shared, units).withColumnRenamed("id", "text_id"), "text_id", "left")
    named = saved(linked.withColumn("component", F.coalesce("component", "text_id")), "text-classes")
    first = named.groupBy("component").agg(F.min(F.struct(F.col("first").isNull(), "first", "text_id")).alias("of"))
    first = first.select("component", F.col("of.first").alias("class_id"), F.col("of.text_id").alias("class_text"))
    of_text = saved(looked_up(named, first, "component").select("text_id", "class_id", "class_text"), "text-classes")

    worded = looked_up(sketched.where("bands is not null").select("doc_id", "text_id"), of_text, "text_id")
    alone = sketched.where("bands is null").select("doc_id", "text_id", F.col("doc_id").alias("class_id"), F.col("text_id").alias("class_text"))
    return worded.select(*alone.columns).union(alone)


def without_duplicates(df: DataFrame) -> DataFrame:
    """The rows of ``df`` with one document of each class: that of the smallest ``doc_id``. Documents without words stay.

    Only rows that may have a copy are shuffled; all others stay where they are.
    """
    keep = F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("text_id") == F.col("class_text"))
    classes = near_duplicates(df).groupBy(F.col("doc_id").alias("_id"), F.col("text_id").alias("_text"))
    copies = classes.agg(F.count(F.lit(1)).alias("_n"), F.max(keep).alias("_keep")).where("_n > 1 or not _keep")
    copies = saved(copies.select("_id", "_text", "_keep"), "copies")
    rows = df.withColumn("_hash", F.xxhash64("text"))
    worded = F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    marked = perhaps_in(rows, F.xxhash64("_hash", "doc_id"), copies.select(F.xxhash64("_text", "_id"))).withColumn("_perhaps", F.col("_perhaps") & worded)
    unsure = marked.where("_perhaps")
    chosen = unsure.join(copies, unsure["doc_id"].eqNullSafe(copies["_id"]) & (unsure["_hash"] == copies["_text"]), "left")
    chosen = chosen.where(F.coalesce("_keep", F.lit(True))).dropDuplicates(["doc_id", "_hash"])
    return marked.where("not _perhaps").select(*df.columns).union(chosen.select(*df.columns))
