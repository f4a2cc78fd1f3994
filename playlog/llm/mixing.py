"""Mixing sources to target weights by a low-discrepancy schedule.

Each source's documents are shuffled and laid end to end, once per pass, and cut
into blocks of equally many words. The schedule says which source gives the next
block: slot ``i`` takes the van der Corput point of ``i`` (its bits reversed) to
the cumulative shares of the sources. The sources' slots are ranked, and slot
``r`` of a source takes its block ``r``. Any stretch of the mix is thus close to
the target weights, and over the whole mix every source meets its target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlog.llm.tables import saved, with_running_totals

#: Sources, ordered by name with null last, take these weights in turn.
WEIGHTS = (5, 2, 1)
#: Size of the mix as a share of all words.
SHARE = 1.5
#: Most passes over a source.
PASSES = 2
#: Words in a block.
BLOCK = 1024
#: Parts into which the shuffled documents of a source are dealt.
PARTS = 4096


def word_count(text: str) -> F.Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame) -> DataFrame:
    """Words to take from each source: one row per source.

    The mix is shared by weight. A source that would be passed over more than
    ``PASSES`` times stops there, and the others share the rest by weight: with the
    sources in the order in which they fill up, the rest of the mix by the weight left
    rises to the level of the last full source and falls after it. All rows here are
    totals of sources.
    """
    sources = sized.groupBy("_source").agg(F.sum("size").alias("source_size"), F.first("source").alias("_name"))
    ranked = sources.withColumn("_n", F.row_number().over(Window.orderBy(F.col("_name").asc_nulls_last())) - 1)
    weighed = ranked.withColumn("_weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("_n") % len(WEIGHTS) + 1).cast("int")))
    most = F.col("source_size") * PASSES
    by_level = Window.orderBy(most / F.col("_weight"), "_n")
    rest = by_level.rowsBetween(0, Window.unboundedFollowing)
    full = F.coalesce(F.sum(most).over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = weighed.withColumn("_level", (F.sum("source_size").over(whole) * SHARE - full) / F.sum("_weight").over(rest))
    level = F.max("_level").over(whole)
    target = F.least(level * F.col("_weight"), most.cast("double"))
    blocks = F.ceil(F.round(target) / BLOCK)
    return (
        levels.withColumn("target", F.coalesce(target, F.lit(0.0)))
        .withColumn("_blocks", F.coalesce(blocks, F.lit(0)))
        .withColumn("_first", F.coalesce(F.sum("_blocks").over(Window.orderBy("_n").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("_bits", F.length(F.bin(F.sum("_blocks").over(whole))))
        .select("_source", "source_size", "target", "_blocks", "_first", "_bits")
    )


def schedule(targets: DataFrame) -> DataFrame:
    """The slots of the mix: ``_source``, ``slot`` and the ``_block`` of the source that it takes.

    They are written, as Spark judges by their true size whether to broadcast them; from the
    few targets alone it would take them for a few rows, however many they are.
    """
    chunk = 1 << 16
    chunks = targets.where("_blocks > 0").withColumn("_from", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1, F.lit(chunk)))).repartition("_source", "_from")
    points = chunks.withColumn("_at", F.explode(F.sequence(F.col("_from"), F.least(F.col("_from") + chunk, F.col("_blocks")) - 1)))
    reversed_bits = F.reverse(F.lpad(F.bin(F.col("_first") + F.col("_at")), F.col("_bits"), F.lit("0")))
    slots = points.select("_source", F.conv(reversed_bits, 2, 10).cast("long").alias("slot"))
    slots = slots.withColumn("_part", F.shiftright("slot", 16))
    return saved(with_running_totals(slots, "_source", "_part", ["slot"], {"_block": F.lit(1)}).drop("_part"), "mix-slots")


def placed(df: DataFrame, text: str = "text", source: str = "source", seed: int = 0) -> DataFrame:
    """The documents in their sources' shuffled order.

    Adds ``size`` (words), ``source_size``, ``target``, ``_start`` (words before it in the
    source) and ``_place`` (documents before it), which together with ``_source``
    names a row even where rows repeat.
    """
    columns = [c for c in df.columns if c not in ("size", "source_size", "target")]
    sized = df.select(*columns, word_count(text).alias("size"), F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("_source"))
    sized = sized.withColumn("_mixed", F.xxhash64(F.lit(seed), *columns))
    if source != "source":
        sized = sized.withColumn("source", F.col(source))
    return in_order(sized, {"_start": F.col("size"), "_place": F.lit(1)}).drop("_mixed")


def in_order(sized: DataFrame, totals: dict[str, F.Column]) -> DataFrame:
    """Add running totals over the documents of each ``_source`` by their hash ``_mixed``, which deals them into parts."""
    dealt = sized.withColumn("_part", F.floor(F.col("_mixed") / F.lit(2**64 // PARTS)))
    return with_running_totals(dealt, "_source", "_part", ["_mixed"], totals).drop("_part")


def pieces(order: DataFrame, slots: DataFrame) -> DataFrame:
    """Each document's stretches in the mix, with the ``slot`` of each (null: not taken) and its ``words``."""
    begin = F.col("_start") + F.col("_pass") * F.col("source_size")
    end = begin + F.col("size")
    block = F.col("_block") * BLOCK
    spread = (
        order.withColumn("_pass", F.explode(F.sequence(F.lit(0), F.lit(PASSES - 1))))
        .withColumn("_block", F.explode(F.sequence(F.floor(begin / BLOCK), F.floor(F.greatest(begin, end - 1) / BLOCK))))
        .withColumn("words", F.greatest(F.lit(0), F.least(end, block + BLOCK, F.round("target").cast("long")) - F.greatest(begin, block)))
    )
    return spread.join(slots, ["_source", "_block"], "left").withColumn("words", F.when(F.col("slot").isNull(), 0).otherwise(F.col("words")))


def mix_sizes(df: DataFrame) -> DataFrame:
    """How many words the mix takes of each document of ``df``.

    One row per row of ``df``: ``doc_id``, ``size``, ``source_size``, ``target`` and
    ``taken``. Null and empty texts have size 0 and give nothing; a null source is a
    source of its own; repeated rows count each.
    """
    order = saved(placed(df.select("doc_id", "text", "source")).drop("text"), "mix-order")
    targets = saved(source_targets(order), "mix-targets")
    slots = schedule(targets)
    taken = pieces(order.join(targets.select("_source", "source_size", "target"), "_source"), slots)
    keys = ["_source", "_place", "doc_id", "size", "source_size", "target"]
    return taken.groupBy(*keys).agg(F.sum("words").alias("taken")).drop("_source", "_place")


def mix(df: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed documents in the order of the schedule, with the columns of ``df``.

    A document appears once for each pass that takes it. Where a source's share ends
    within a document, its text ends after the last word of the share, with its white space
    as it was. Documents without words are left out.

    Order and schedule are worked out on hashes and sizes. As the hashes are spread evenly, a
    document's hash tells about where in the mix it goes, so texts and their exact places are
    sent there at once, and each text travels once for each time it is taken. At the borders
    of tasks the order may be off by the little that hashes are uneven.
    """
    names = ["_source", "_mixed", "_also"]
    hashes = [F.xxhash64(F.lit(s), *df.columns).alias(n) for s, n in ((seed, "_mixed"), (~seed, "_also"))]
    named = df.select(F.struct(*df.columns).alias("_row"), F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_source"), *hashes)
    sized = named.select(*names, F.col("_row.source").alias("source"), word_count("_row.text").alias("size"))
    order = saved(in_order(sized, {"_start": F.col("size")}), "mix-order")
    targets = saved(source_targets(order), "mix-targets")

    begin = F.col("_start") + F.col("_pass") * F.col("source_size")
    passes = (
        order.drop("source")
        .join(targets.select("_source", "source_size", "target"), "_source")
        .withColumn("_pass", F.explode(F.sequence(F.lit(0), F.lit(PASSES - 1))))
        .withColumn("_words", F.least(F.col("size"), F.round("target").cast("long") - begin))
        .where("_words > 0")
        .withColumn("_block", F.floor(begin / BLOCK))
    )
    place = F.struct("slot", "_start", F.when(F.col("_words") < F.col("size"), F.col("_words").cast("int")).alias("words"))
    placed_rows = passes.join(schedule(targets), ["_source", "_block"])
    places = saved(placed_rows.select(*names, "_pass", (F.col("source_size") / F.col("target")).alias("_span"), place.alias("_place")), "mix-places")

    taken = saved(places.groupBy("_source", "_pass").agg(F.max("_mixed").alias("_last"), F.first("_span").alias("_span")), "mix-passes")
    texts = named.join(taken, "_source").where("_mixed <= _last")
    about = F.floor((F.col("_pass") + F.col("_mixed") / 2.0**64 + 0.5) * F.col("_span") * 2.0**40).alias("_about")
    keys = ["_about", "_pass", *names]
    near = places.select(about, *keys[1:], "_place").unionByName(texts.select(about, *keys[1:], "_row"), allowMissingColumns=True).repartitionByRange("_about")
    text_first = Window.partitionBy(*keys).orderBy(F.col("_row").isNull())
    met = near.withColumn("_row", F.first("_row").over(text_first)).where("_place is not null")
    mixed = met.select("_row", "_place").sortWithinPartitions("_place.slot", "_place._start")
    words = F.regexp_extract_all("_row.text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    cut = F.when(F.col("_place.words").isNotNull(), F.array_join(F.slice(words, F.lit(1), F.col("_place.words")), "")).otherwise(F.col("_row.text"))
    return mixed.select(*(cut.alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in df.columns))
