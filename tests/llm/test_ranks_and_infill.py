"""Encoding by token ranks against the public library, and fill-in-the-middle texts against plain slicing."""

from __future__ import annotations

import base64
import hashlib
import re

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from playlog.llm import infill, queries, rank_bpe

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD_TEXTS = [None, "", " ", "\n\n x\ty  ", "it's  <|endoftext|> 12½ naïve 東京   end", "-" * 300 + "=-" * 50, "ab" * 4000, "a\x00b \x1c c\x00", "東京" * 700, "a" * 129, "\n", "x\n\ny"]


def library(split: str = SPLIT) -> tiktoken.Encoding:
    with open(queries.token_ranks(), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=split, mergeable_ranks=ranks, special_tokens={})


def texts_and_odd(spark, root):
    odd = spark.createDataFrame(list(enumerate(ODD_TEXTS, -100)), "doc_id long, text string")
    return spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").union(odd)


def test_encoding_by_ranks_equals_the_library(spark, small_root):
    public = library()
    df = texts_and_odd(spark, small_root).withColumn("ids", F.lit("clash"))
    rows = rank_bpe.decode(rank_bpe.encode(df, queries.token_ranks()), queries.token_ranks()).collect()
    assert len(rows) == df.count()
    for r in rows:
        assert r.ids == public.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()


def test_words_of_any_bytes_equal_the_library():
    # Strings made up for the test: few letters, so that pairs repeat and overlap.
    random = np.random.default_rng(5)
    with open(queries.token_ranks(), "rb") as file:
        ranks = rank_bpe.Ranks(file.read())
    words = ["".join(random.choice(list(letters), random.integers(1, 400))) for letters in ("ab", "aeinst", "eé", "-=", "の東京") for _ in range(60)]
    found = ranks.encode_words([w.encode() for w in words])
    long = {w: ranks._merge_long(w.encode()) for w in words}
    whole = library(r"[\s\S]+")
    for w in words:
        expected = np.array(whole.encode_ordinary(w), np.int32).tobytes()
        assert found[w.encode()] == expected
        assert long[w] == expected or w.encode() in ranks.ranks


def test_null_ids_decode_to_nothing(spark):
    df = spark.sql("SELECT CAST(NULL AS ARRAY<INT>) AS ids")
    assert bytes(rank_bpe.decode(df, queries.token_ranks()).first().decoded) == b""
    assert rank_bpe.encode(spark.createDataFrame([], "text string"), queries.token_ranks()).count() == 0


def expected_infill(doc_id: int | None, text: str) -> tuple:
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    low, high = sorted(d % (len(lines) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(part) for part in (lines[:low], lines[low:high], lines[high:]))
    if draws[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilled_texts_equal_plain_slicing_and_come_back(spark, small_root):
    marked = spark.createDataFrame([(-1, "a <P> b\nc"), (-2, "a<\n<S\nP>"), (None, "no name\nhere\n"), (-3, "é\n" * 5000)], "doc_id long, text string")
    df = texts_and_odd(spark, small_root).union(marked)
    rows = infill.fill_in_middle(df.withColumn("n", F.lit("clash"))).withColumn("back", infill.restored(F.col("infill"))).collect()
    assert len(rows) == df.count()
    for r in rows:
        assert tuple(r.infill) == expected_infill(r.doc_id, r.text or "")
        assert r.back == (r.text or "")
    assert {r.infill.form for r in rows} == {"plain", "psm", "spm"}
    assert infill.fill_in_middle(spark.createDataFrame([], df.schema)).count() == 0


def test_shares_of_forms_can_be_set(spark):
    df = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("one\ntwo").alias("text"))
    forms = [r.infill.form for r in infill.fill_in_middle(df, cut=50, suffix_first=0).collect()]
    assert set(forms) == {"plain", "psm"} and 150 < forms.count("plain") < 250


def test_index_gives_every_value_back():
    random = np.random.default_rng(6)
    for steps in (random.integers(0, 5, 20_000), random.integers(0, 100_000, 3000), random.geometric(0.01, 50_000), np.array([7]), np.zeros(500, np.int64), np.array([0, 2**40, 1])):
        values = np.cumsum(steps).astype(np.int64)
        index = infill.RankIndex(values)
        assert (index[np.arange(len(values))] == values).all()
    even = infill.RankIndex(np.arange(0, 10**6, 60))
    assert len(even.starts) == 1
