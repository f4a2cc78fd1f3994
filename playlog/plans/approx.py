"""Approximate statistics: sketches, quantiles, sampling and MinHash similarity.

Each query takes ``(spark, root)``. Sketches are Spark's built-in
HyperLogLog++ (``approx_count_distinct``) and Greenwald-Khanna quantiles
(``percentile_approx``), both merged map-side before any shuffle.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import utc_day
from ..operators import sessions as S
from ..operators.counts import SONG
from ..sinks.files import broadcast_if_small, stored
from ..sources.tables import LISTEN_COLUMNS, read_listens

# Relative standard deviation asked of HyperLogLog++ sketches.
SKETCH_RSD = 0.01
# Log2 of the registers of a sketch: a standard error of about 1%.
SKETCH_LG_K = 13
# Accuracy of percentile_approx: rank error at most 1/ACCURACY of the rows.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct_tracks_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Per user, a HyperLogLog++ estimate of distinct non-null titles."""
    plays = read_listens(spark, root)
    return plays.groupBy("user_id").agg(
        F.approx_count_distinct("track_name", SKETCH_RSD).alias("distinct_tracks_estimate")
    )


def approx_listeners_per_song(spark: SparkSession, root: str) -> DataFrame:
    """Per song, a HyperLogLog estimate of distinct listeners; a song with few listeners has a small sketch."""
    plays = read_listens(spark, root).where(F.col("user_id").isNotNull() & F.col("track_name").isNotNull())
    return plays.groupBy(*SONG).agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(SKETCH_LG_K))).alias("listeners_estimate"))


def approx_daily_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day, a HyperLogLog++ estimate of distinct listeners."""
    plays = read_listens(spark, root).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    return plays.groupBy(utc_day("ts").alias("day")).agg(
        F.approx_count_distinct("user_id", SKETCH_RSD).alias("listeners_estimate")
    )


HEAVY_SHARE = 0.001


def approx_top_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Songs holding at least 0.1% of all titled plays, with their counts.

    Counts are combined per partition before the shuffle, so only one partial
    count per song and partition moves; the total is a scalar subquery.
    """
    titled = read_listens(spark, root).where(F.col("track_name").isNotNull())
    total = titled.select(F.count(F.lit(1))).scalar()
    counts = titled.groupBy(*SONG).agg(F.count(F.lit(1)).alias("play_count_estimate"))
    return counts.where(F.col("play_count_estimate") >= F.lit(HEAVY_SHARE) * total)


def approx_session_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of session duration and plays (split rule)."""
    bounds = S.sessions(read_listens(spark, root), with_tracks=False)
    qs = list(QUANTILES)
    row = bounds.agg(
        F.percentile_approx("duration", qs, QUANTILE_ACCURACY).alias("d"),
        F.percentile_approx("play_count", qs, QUANTILE_ACCURACY).alias("p"),
    )
    zipped = row.select(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), "d", "p").alias("z"))
    return zipped.select(F.inline("z")).select(
        F.col("q").cast("double").alias("q"),
        F.col("d").cast("long").alias("duration_s"),
        F.col("p").cast("long").alias("plays"),
    )


SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 17


def _uniform(seed: int) -> Column:
    """A pseudo-random number in [0, 1) from a row's place in its file and a seed."""
    h = F.xxhash64("_metadata.file_path", "_metadata.row_index", F.lit(seed))
    return F.pmod(h, F.lit(1 << 30)) / float(1 << 30)


def sample_plays(plays: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """A per-user sample: each row kept with ``fraction``, plus each user's earliest-submitted row.

    ``plays`` is read from Parquet files. The keep decision hashes a row's file and
    place, so equal rows are drawn independently and a retry draws the same ones. The
    earliest row per user comes from a per-user minimum (combined map-side),
    and is added only when sampling did not already keep it; no join is needed.
    """
    scored = plays.where(F.col("user_id").isNotNull()).withColumn("_u", _uniform(seed))
    kept = scored.where(F.col("_u") < fraction).select(*LISTEN_COLUMNS)
    first = F.min(F.struct(F.col("submitted_at").alias("_sub"), F.col("_u"), *[F.col(c) for c in LISTEN_COLUMNS]))
    earliest = scored.groupBy(F.col("user_id").alias("_user")).agg(first.alias("r")).select("r.*")
    extra = earliest.where(F.col("_u") >= fraction).select(*LISTEN_COLUMNS)
    return kept.unionByName(extra)


def sample_plays_per_user(spark: SparkSession, root: str) -> DataFrame:
    """A 1% sample of each listener's plays that keeps every listener."""
    return sample_plays(read_listens(spark, root))


MINHASH_BANDS = 70
MINHASH_ROWS = 4
MIN_SIMILARITY = 0.5
DEVIATIONS = 5


def similar_candidates(
    pairs: DataFrame,
    threshold: float = MIN_SIMILARITY,
    bands: int = MINHASH_BANDS,
    rows: int = MINHASH_ROWS,
) -> DataFrame:
    """``user_a, user_b, na, nb``: pairs that agree on a band of their MinHash signatures, and their set sizes.

    A user's items are brought together first, so that signatures are never shuffled in parts.
    Pairs whose sizes alone keep them below ``threshold`` are left out, and so are those whose
    signatures agree in too few places: each row carries one bit per place, which agrees with
    probability (1 + similarity) / 2. Pairs at the threshold lie ``DEVIATIONS`` standard deviations above the limit.
    """
    places = bands * rows
    minima = [F.min(F.xxhash64("item", F.lit(f))).alias(f"h{f}") for f in range(places)]
    signatures = pairs.repartition("user").groupBy("user").agg(F.count(F.lit(1)).alias("n"), *minima)
    keys = [F.xxhash64(F.lit(b), *[F.col(f"h{b * rows + r}") for r in range(rows)]) for b in range(bands)]
    bits = [F.shiftleft(F.col(f"h{f}").bitwiseAND(F.lit(1)), f % 64) for f in range(places)]
    words = [reduce(Column.bitwiseOR, bits[w : w + 64]) for w in range(0, places, 64)]
    band = signatures.select("user", "n", F.array(*words).alias("bits"), F.explode(F.array(*keys)).alias("key"))
    a = band.select(F.col("user").alias("user_a"), F.col("n").alias("na"), F.col("bits").alias("_a"), "key")
    b = band.select(F.col("user").alias("user_b"), F.col("n").alias("nb"), F.col("bits").alias("_b"), "key")
    differ = reduce(Column.__add__, (F.bit_count(F.col("_a")[w].bitwiseXOR(F.col("_b")[w])) for w in range(len(words))))
    most = places * (1 - threshold) / 2 + DEVIATIONS * math.sqrt(places * (1 - threshold**2) / 4)
    alike = (F.least("na", "nb") >= F.lit(threshold) * F.greatest("na", "nb")) & (differ <= most)
    return a.join(b, "key").where((F.col("user_a") < F.col("user_b")) & alike).select("user_a", "user_b", "na", "nb").distinct()


def similar_users(
    pairs: DataFrame,
    threshold: float = MIN_SIMILARITY,
    bands: int = MINHASH_BANDS,
    rows: int = MINHASH_ROWS,
) -> DataFrame:
    """Pairs of users whose sets of ``item`` values have Jaccard similarity >= threshold.

    ``pairs`` holds distinct ``(user, item)`` rows. Each candidate's exact
    similarity is computed by joining the two item sets, so reported values are
    exact and recall is what the banding gives (above 0.9999 at similarity 0.6
    with the defaults).
    """
    pairs = stored(pairs, "user-items")
    left = broadcast_if_small(stored(similar_candidates(pairs, threshold, bands, rows), "candidates")).join(pairs.withColumnRenamed("user", "user_a"), "user_a")
    shared = left.join(pairs.withColumnRenamed("user", "user_b"), ["user_b", "item"])
    sized = shared.groupBy("user_a", "user_b", "na", "nb").agg(F.count(F.lit(1)).alias("inter"))
    sim = F.col("inter") / (F.col("na") + F.col("nb") - F.col("inter"))
    return sized.select("user_a", "user_b", sim.alias("similarity_estimate")).where(
        F.col("similarity_estimate") >= threshold
    )


def similar_listeners_minhash(spark: SparkSession, root: str) -> DataFrame:
    """Listener pairs whose sets of played titles are at least half shared."""
    plays = read_listens(spark, root).where(F.col("user_id").isNotNull() & F.col("track_name").isNotNull())
    pairs = plays.select(F.col("user_id").alias("user"), F.col("track_name").alias("item")).distinct()
    return similar_users(pairs)
