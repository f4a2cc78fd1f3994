"""Secrets in texts: known patterns, and strings that look random.

Long strings of letters and digits go through a battery of tests under the
encoding that their characters suggest: a chi-squared test of how evenly they use
its alphabet, a runs test of how often letters, capitals and digits alternate, and
the correlation of neighbours. Where nothing alternates, as in keys of small letters
only, the letters are held against those of ordinary words. False discoveries are controlled within classes of
length over the whole corpus, so many short words don't hide or fake a long key.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
#: Texts without any of these have no assignment.
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
#: Shortest secret value, access key, hex string and tested string.
LEAST = {"assign": 6, "access": 20, "hex": 24, "random": 16}
#: Runs of both base64 alphabets, which hold all tested strings, and strings of the standard and of the URL-safe one.
RUN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
LONG = re.compile(r"[A-Za-z0-9+/]{16,}={0,2}")
LONG_URL = re.compile(r"[A-Za-z0-9_-]{16,}={0,2}")
#: Encodings by alphabet; a string has the first that holds all its characters.
ENCODINGS = (
    "0123456789",
    "0123456789abcdef",
    "0123456789ABCDEF",
    "abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "0123456789abcdefghijklmnopqrstuvwxyz",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
)
#: Letters from a to z in a thousand of ordinary words: about the mean of English, French, German and Spanish.
LETTERS = (84, 16, 32, 45, 140, 14, 19, 30, 68, 4, 8, 45, 28, 76, 61, 19, 5, 66, 74, 68, 41, 12, 11, 3, 9, 8)
#: Share of false discoveries, and chance at which a random string may fail the other tests.
FALSE, FAIL = 0.01, 0.001
#: Alternations that an ordinary string has at least on average: one, and one more per so many characters.
ORDINARY = 16
FOUND = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("kind", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("rarity", T.IntegerType())]))


def rarity(string: str) -> int:
    """How unlikely an ordinary string looks as random: minus ten times the logarithm of the chance.

    It is judged by its alternations or, where it has next to none, by its letters. 0 for
    strings that a test shows not to be random, and for numbers: an account number is as
    evenly spread as a key of digits.
    """
    kinds = ["0" if c.isdigit() else "a" if c.islower() else "A" for c in string if c.isalnum()]
    n = len(kinds)
    changes = sum(a != b for a, b in zip(kinds, kinds[1:], strict=False))
    letters = [ord(c) - ord("a") for c in string.lower() if c.isalpha()]
    if changes < 3 and not letters:
        return 0
    alphabet = next(a for a in ENCODINGS if set(string) <= {*a, "="})
    size = len(alphabet)
    spread = size * sum(c * c for c in Counter(string).values()) / len(string) - len(string)
    # Wilson and Hilferty's normal approximation of chi-squared
    uneven = ((max(spread, 0) / (size - 1)) ** (1 / 3) - 1 + 2 / (9 * (size - 1))) / math.sqrt(2 / (9 * (size - 1)))
    places = [alphabet.find(c) for c in string.rstrip("=")]
    mean = sum(places) / len(places)
    around = sum((p - mean) ** 2 for p in places) or 1
    serial = abs(sum((p - mean) * (q - mean) for p, q in zip(places, places[1:], strict=False)) / around + 1 / len(places)) * math.sqrt(len(places))
    if min(math.erfc(uneven / math.sqrt(2)) / 2, math.erfc(serial / math.sqrt(2))) < FAIL / 2:
        return 0
    if changes < 3:
        # Ordinary words reach a likelihood ratio of x with a chance of 1 / x at most
        return max(0, round(10 * sum(math.log10(sum(LETTERS) / len(LETTERS) / LETTERS[i]) for i in letters)))
    mean = 1 + n / ORDINARY
    # Poisson tail in logarithms: for long strings, every term is too small for a float. Past the mean, terms soon vanish.
    last = max(changes, int(mean)) + 40 + int(10 * math.sqrt(mean))
    terms = [k * math.log(mean) - mean - math.lgamma(k + 1) for k in range(changes, last)]
    most = max(terms)
    tail = most + math.log(sum(math.exp(t - most) for t in terms))
    return max(0, round(-10 * tail / math.log(10)))


def _rated(text: str, runs: list[re.Match], known: list[tuple]) -> list[tuple[int, int, int, int | None]]:
    """The tested strings in the runs of a text outside the known spans, with their rarity.

    A URL-safe string counts as a whole, and as no less rare than any part between its
    signs, unless it is shown not to be random: then its parts count by themselves.
    """
    free = lambda m: not any(begin < m.end() and m.start() < end for begin, _, end, _ in known)
    rated = [(m.start(), 3, m.end(), rarity(m[0])) for run in runs for m in LONG.finditer(text, *run.span()) if free(m)]
    for m in (m for run in runs if "-" in run[0] or "_" in run[0] for m in LONG_URL.finditer(text, *run.span())):
        if ("-" in m[0] or "_" in m[0]) and m[0].strip("-_=") and free(m):
            parts = [s for s in rated if s[0] < m.end() and m.start() < s[2]]
            whole = rarity(m[0])
            if whole or not parts:
                rare = [(m.start(), 3, m.end(), whole), *(s for s in parts if s[3])]
                rated = [s for s in rated if s not in parts]
                rated.append((min(s[0] for s in rare), 3, max(s[2] for s in rare), max(s[3] for s in rare)))
    return rated


def find_spans(text: str) -> list[tuple[int, int, int, int | None]]:
    """Spans as (start, kind, end, rarity), in order. Pattern spans have no rarity; tested strings don't overlap them."""
    spans = []
    lower = text.lower()
    if any(w in lower for w in ASSIGN_WORDS):
        spans += [(m.start(), 0, m.end(), None) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST["assign"]]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end(), None) for m in ACCESS.finditer(text) if len(m[0]) >= LEAST["access"]]
    runs = list(RUN.finditer(text))
    for s in runs:
        if len(s[0]) >= LEAST["hex"]:
            spans += [(m.start(), 2, m.end(), None) for m in HEX.finditer(text, s.start(), s.end()) if len(m[0]) >= LEAST["hex"]]
    return sorted(spans + _rated(text, runs, spans), key=lambda s: s[:3])


def scan(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``found``: the spans of each row's whole text, in code points. Strings that were only tested are among them, with their rarity. A null text has none."""
    names = [f.name for f in FOUND.elementType.fields]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(n, pa.int32()) for n in names]))
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text)).to_pylist()
            found = pa.array([[dict(zip(names, s, strict=True)) for s in find_spans(x or "")] for x in texts], kind)
            kept = [i for i, n in enumerate(batch.schema.names) if n != "found"]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), found], [*(batch.schema.names[i] for i in kept), "found"])

    return df.mapInArrow(run, T.StructType([*(f for f in df.schema.fields if f.name != "found"), T.StructField("found", FOUND)]))


def _length_class(span: Column) -> Column:
    """Lengths from 16, 24, 32, 48, 64 and 128 characters."""
    length = span["end"] - span["start"]
    return sum(((length >= least).cast("int") for least in (24, 32, 48, 64, 128)), F.lit(0))


def limits(scanned: DataFrame) -> dict[int, int]:
    """The rarity that counts as random, by class of length.

    Benjamini and Hochberg's procedure over all tested strings of the corpus, counted by
    rarity in whole steps: a few hundred rows at most.
    """
    tested = scanned.select(F.explode("found").alias("s")).where("s.rarity is not null")
    counts: dict[int, Counter] = {}
    for r in tested.groupBy(_length_class(F.col("s")).alias("length"), F.least(F.col("s.rarity"), F.lit(300)).alias("rarity")).count().collect():
        counts.setdefault(r["length"], Counter())[r["rarity"]] = r["count"]
    found = {}
    for length, by_rarity in counts.items():
        total, above = sum(by_rarity.values()), 0
        for least in sorted(by_rarity, reverse=True):
            above += by_rarity[least]
            if least and 10 ** (-least / 10) * total <= FALSE * above:
                found[length] = least
    return found


def secrets(found: str, least: dict[int, int]) -> Column:
    """Of the spans in a column ``found``, those of patterns and the strings that count as random."""
    return F.filter(found, lambda s: s["rarity"].isNull() | _any([(_length_class(s) == c) & (s["rarity"] >= r) for c, r in least.items()]))


def _any(tests: list[Column]) -> Column:
    out = F.lit(False)
    for test in tests:
        out = out | test
    return out


def redact(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace each secret in the texts by its kind in brackets; overlapping ones by that of the first. Other columns stay as they are."""
    own = "_own_found" if "found" in df.columns else "found"
    scanned = scan(df.withColumnRenamed("found", own), text)
    chosen = scanned.withColumn("found", secrets("found", limits(scanned)))
    names = F.array(*(F.lit(f"[{k}]") for k in KINDS))
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(done: Column, span: Column) -> Column:
        between = F.substring(F.col(text), done["at"] + 1, F.greatest(F.lit(0), span["start"] - done["at"]))
        mark = F.when(span["start"] >= done["at"], F.concat(between, F.element_at(names, span["kind"] + 1))).otherwise(F.lit(""))
        return F.struct(F.concat(done["out"], mark).alias("out"), F.greatest(done["at"], span["end"]).alias("at"))

    clean = F.aggregate("found", start, step, lambda done: F.concat(done["out"], F.substring(F.col(text), done["at"] + 1, F.length(text))))
    return chosen.withColumn(text, F.when(F.size("found") > 0, clean).otherwise(F.col(text))).select(*(F.col(own).alias(c) if c == "found" else c for c in df.columns))


def span_digests(scanned: DataFrame) -> DataFrame:
    """Per document, the number of spans of each pattern, a digest of them, and all spans as text."""
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ","
    )
    spans = scanned.withColumn("found", secrets("found", limits(scanned)))
    number = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return spans.select(
        "doc_id", number(0).alias("n_assign"), number(1).alias("n_access"), number(2).alias("n_hex"),
        F.sha2(listed(F.filter("found", lambda s: s["kind"] < 3)), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
    )
