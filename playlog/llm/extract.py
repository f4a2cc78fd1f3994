"""Main text of web pages, as a maximum-scoring run of words and tags.

Words score by the part of the page in which they stand, tags score negative, and
one linear scan finds the contiguous region with the largest sum. If that lies in an
article, it is widened to the whole of it, so runs of tags cost no title or last paragraph. The weights come
from labelled pages: those whose own ``<article>`` marks the main text. On other pages,
any part that may hold main text scores like an article.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Comments, elements whose content is no text, and tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|object|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[/!?a-z][^>]*(?:>|\Z)",
    re.S | re.I,
)
#: Elements within a line of text. All others, and ``br``, part words.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold main text, and words in a class, id or role that say the same.
ASIDE = frozenset("nav header footer aside form button menu dialog head".split())
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header menu modal "
    "nav navbar navigation newsletter notice pagination popup promo related respond share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget".split()
)
#: Words that say nothing of what an element holds, as in ``ad-slot`` or ``comment-list``.
HOLDERS = frozenset(
    "area block body bottom box card container content feed form group inner item items label left link links list outer panel right row section signup slot "
    "text thread title top unit wrap wrapper zone".split()
)
#: Elements that hold the main text whatever their class says of the page.
FRAME = frozenset("html body main article".split())
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Score of a word where the labelled pages say nothing, and of a tag.
WORD, TAG = 1.0, -0.2
#: Largest score of a word, either way.
MOST = 3.0
#: Words for which the score without labelled pages counts in that learned from them.
PRIOR = 100


def _place(tag: str, attributes: str, around: tuple[str, bool]) -> tuple[str, bool]:
    """The part of the page that a tag opens: its name, and whether it holds no main text.

    Within a part without main text, everything belongs to that part. A class name counts
    if all its words do, or say nothing: ``cookie-banner`` and ``ad-slot`` are no main text, but
    ``has-sidebar`` may hold it.
    """
    if around[1] or tag in INLINE:
        return around
    names = [] if tag in FRAME else [re.findall("[a-z]+", n) for found in NAMES.findall(attributes) for n in "".join(found).lower().split()]
    for told in ([word for word in name if word not in HOLDERS] for name in names):
        if told and ASIDE_NAMES.issuperset(told):
            return f"{tag}.{told[0]}", True
    if tag in ASIDE:
        return tag, True
    return (tag, False) if tag in ("article", "main", "section", "table", "ul", "ol", "body") else around


def runs(page: str) -> Iterator[tuple[str, bool, bool, str]]:
    """The texts between tags: part of the page, whether it holds no main text, whether in an article, text.

    A tag comes as a run without text: a space where it parts words, else empty.
    """
    opened: list[tuple[str, tuple[str, bool], bool]] = []
    count: Counter = Counter()
    place, inside, at = ("", False), False, 0
    for m in MARKUP.finditer(page):
        if m.start() > at:
            yield *place, inside, page[at : m.start()]
        at = m.end()
        tag = (m[3] or "").lower()
        yield *place, inside, "" if tag in INLINE or not (tag or m[1]) else " "
        if not tag or tag in VOID or tag in INLINE or tag == "p" or m[4].endswith("/"):
            continue
        if not m[2]:
            opened.append((tag, place, inside))
            count[tag] += 1
            place, inside = _place(tag, m[4], place), inside or tag == "article"
        elif count[tag]:
            while opened:
                name, place, inside = opened.pop()
                count[name] -= 1
                if name == tag:
                    break
    if at < len(page):
        yield *place, inside, page[at:]


def count_words(page: str) -> Counter:
    """Words of a labelled page by part of the page and whether they are main text; none for a page without words in an article."""
    counts: Counter = Counter()
    if re.search(r"<article\b", page, re.I):
        for name, aside, inside, text in runs(page):
            if words := len(text.split()):
                counts[name, inside and not aside] += words
    return counts if any(main for _, main in counts) else Counter()


def main_text(page: str, weights: dict[str, float]) -> str:
    """The words of the best region, without those of parts that hold no main text.

    Character references are decoded and white space becomes one space.
    """
    parts = list(runs(page))
    labelled = any(inside and not aside and text.strip() for _, aside, inside, text in parts)
    article = max(WORD, weights.get("article", WORD))
    found, total, begin, best, region = [], 0.0, 0, 0.0, (0, 0)
    for name, aside, inside, text in parts:
        if words := len(text.split()):
            # What an article holds besides main text is left out, but doesn't end it
            if not (aside and inside):
                total += words * (weights.get(name, -WORD if aside else WORD) if aside or labelled else article)
        else:
            total += TAG
        found.append((aside, text))
        if total <= 0:
            total, begin = 0.0, len(found)
        elif total > best:
            best, region = total, (begin, len(found))
    begin, end = region
    if any(inside for _, _, inside, _ in parts[begin:end]):
        while begin and parts[begin - 1][2]:
            begin -= 1
        while end < len(parts) and parts[end][2]:
            end += 1
    return " ".join(html.unescape("".join(" " if aside else text for aside, text in found[begin:end])).split())


def learn_weights(pages: DataFrame, column: str = "html") -> dict[str, float]:
    """Score of a word by part of the page, as log odds of being main text.

    Counted over all labelled pages; one row for each named part comes back. The names
    are bounded by the element and class names known above. Few words move a score little
    from what it is without any.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for page in batch.column(0).to_pylist():
                total.update(count_words(page or ""))
        rows = [{"name": n[:100], "main": m, "words": w} for (n, m), w in total.items()]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("name", pa.string()), ("main", pa.bool_()), ("words", pa.int64())]))

    words = F.sum(F.when(F.col("main"), F.col("words")).otherwise(0))
    other = F.sum(F.when(~F.col("main"), F.col("words")).otherwise(0))
    counted = pages.select(column).mapInArrow(count, "name string, main boolean, words long").groupBy("name").agg(words.alias("main"), other.alias("other"))
    scores = {}
    for r in counted.collect():
        main = PRIOR / (1 + math.exp(WORD if r.name in ASIDE or "." in r.name else -WORD))
        scores[r.name] = max(-MOST, min(MOST, math.log((r.main + main) / (r.other + PRIOR - main))))
    return scores


def extract(pages: DataFrame, weights: dict[str, float], column: str = "html") -> DataFrame:
    """Add the main text of each page as ``text``: empty for a null or empty page, or where no region scores above 0."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(column)
            texts = pa.array([main_text(page or "", weights) for page in batch.column(at).to_pylist()], pa.string())
            kept = [i for i, n in enumerate(batch.schema.names) if n not in ("text", column)]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), texts], [*(batch.schema.names[i] for i in kept), "text"])

    fields = [f for f in pages.schema.fields if f.name not in ("text", column)]
    return pages.mapInArrow(run, T.StructType([*fields, T.StructField("text", T.StringType())]))
