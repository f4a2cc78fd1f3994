"""Fill-in-the-middle training texts: a text is cut in three, and its middle moved to the end.

Cuts fall between lines. The byte offsets of all line ends of a batch of texts form one
rising sequence, which a learned index holds: straight segments that give the offset of the
n-th line end to within ``ERROR`` bytes, and the remainders that make it exact. A cut after
the k-th line of a text is then one lookup. Moving the pieces is left to Spark.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks before the prefix, the suffix and the middle. A text that holds one stays as it is.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Largest distance in bytes between a segment and the offsets that it stands for, so that a remainder takes one byte.
ERROR = 127
#: Shares, in percent, of texts that are cut, and of those whose suffix comes first.
CUT, SUFFIX_FIRST = 100, 50


class RankIndex:
    """The values of a rising sequence by their rank, as straight segments and remainders."""

    def __init__(self, values: np.ndarray):
        starts, slopes, at = [], [], 0
        while at < len(values):
            length, slope = self._segment(values, at)
            starts.append(at)
            slopes.append(slope)
            at += length
        self.starts, self.slopes = np.array(starts, np.int64), np.array(slopes, np.float64)
        self.bases = values[self.starts]
        self.remainders = np.empty(len(values), np.int8)
        for begin in range(0, len(values), 1 << 16):
            ranks = np.arange(begin, min(begin + (1 << 16), len(values)))
            self.remainders[ranks] = values[ranks] - self._predicted(ranks)

    @staticmethod
    def _segment(values: np.ndarray, at: int) -> tuple[int, float]:
        """How many values from ``at`` on a line through the first one passes closely enough, and its slope."""
        low, high, end, width = 0.0, np.inf, at + 1, 64
        while end < len(values):
            ranks = np.arange(end, min(end + width, len(values)))
            rise = (values[ranks] - values[at]).astype(np.float64)
            lows = np.maximum(low, np.maximum.accumulate((rise - ERROR + 1) / (ranks - at)))
            highs = np.minimum(high, np.minimum.accumulate((rise + ERROR - 1) / (ranks - at)))
            fits = int(np.argmin(np.append(lows <= highs, False)))
            if fits:
                low, high, end = float(lows[fits - 1]), float(highs[fits - 1]), end + fits
            if fits < len(ranks):
                break
            width *= 2
        return end - at, (low + high) / 2 if end > at + 1 else 0.0

    def _predicted(self, ranks: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.starts, ranks, "right") - 1
        return self.bases[segment] + np.rint(self.slopes[segment] * (ranks - self.starts[segment])).astype(np.int64)

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        return self._predicted(ranks) + self.remainders[ranks]


def line_cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """For each text its number of lines ``n``, and the byte offsets ``low`` and ``high`` of two cuts.

    The cuts come after ``first % (n + 1)`` and ``second % (n + 1)`` lines, the earlier one being ``low``.
    """
    texts = texts.cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    borders = np.union1d(np.flatnonzero(data == ord("\n")) + 1, ends)
    rank = np.searchsorted(borders, ends)
    lines, index = np.diff(rank), RankIndex(borders)
    low, high = np.sort([np.asarray(draw) % (lines + 1) for draw in (first, second)], axis=0)
    columns = [lines, index[rank[:-1] + low] - ends[:-1], index[rank[:-1] + high] - ends[:-1]]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["n", "low", "high"])


def draws(name: Column, seed: int) -> list[Column]:
    """Four random numbers below 2^32 that follow from a row's name and the seed."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(name.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(df: DataFrame, name: str = "doc_id", text: str = "text", seed: int = 7, cut: int = CUT, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Add ``infill`` to each row: ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``,
    the text as it was. Texts are plain if they are empty or hold a mark, and by chance if
    ``cut`` is below 100. A null text is empty. Rows with equal names draw the same numbers,
    and so do those without a name. An existing column ``infill`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    first, second, chance, order = draws(F.col(name), seed)
    cuts = F.arrow_udf(line_cuts, "struct<n:long,low:long,high:long>")(whole, first, second)
    marked = F.contains(whole, F.lit(PREFIX)) | F.contains(whole, F.lit(SUFFIX)) | F.contains(whole, F.lit(MIDDLE))
    form = F.when((whole == "") | marked | (chance % 100 >= cut), "plain").when(order % 100 < suffix_first, "spm").otherwise("psm")
    data, at = whole.cast("binary"), F.col("_cuts")
    piece = lambda begin, length: F.substring(data, begin.cast("int") + 1, length.cast("int")).cast("string")
    pieces = F.struct(
        piece(F.lit(0), at["low"]).alias("prefix"),
        piece(at["low"], at["high"] - at["low"]).alias("middle"),
        piece(at["high"], F.octet_length(data)).alias("suffix"),
    )
    parts, chosen = F.col("_pieces"), F.col("_form")
    before, after = F.concat(F.lit(PREFIX), parts["prefix"]), F.concat(F.lit(SUFFIX), parts["suffix"])
    last = F.concat(F.lit(MIDDLE), parts["middle"])
    output = F.when(chosen == "psm", F.concat(before, after, last)).when(chosen == "spm", F.concat(after, before, last)).otherwise(whole)
    chars = lambda part: F.when(chosen != "plain", F.length(parts[part]).cast("long"))
    infill = F.struct(at["n"].alias("n"), chosen.alias("form"), chars("prefix").alias("prefix_chars"), chars("middle").alias("middle_chars"), output.alias("output"))
    cut_up = df.withColumn("_cuts", cuts).withColumn("_form", form).withColumn("_pieces", pieces)
    return cut_up.withColumn("infill", infill).drop("_cuts", "_form", "_pieces")


def restored(infill: Column) -> Column:
    """The text that ``infill`` was made from, by its ``form`` and ``output`` alone."""
    parts = F.split(infill["output"], "<[PSM]>", -1)
    order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    joined = {form: F.concat(*(F.get(parts, F.lit(i)) for i in at)) for form, at in order.items()}
    return F.when(infill["form"] == "psm", joined["psm"]).when(infill["form"] == "spm", joined["spm"]).otherwise(infill["output"])


def infill_digests(df: DataFrame) -> DataFrame:
    """One row per text: its lines and form, the lengths of its pieces, and digests of the output and of the text restored from it."""
    made = F.col("infill")
    return df.select(
        "doc_id",
        *(made[c].alias(c) for c in ("n", "form", "prefix_chars", "middle_chars")),
        F.sha2(made["output"], 256).alias("output_sha256"),
        F.sha2(restored(made), 256).alias("restored_sha256"),
    )
