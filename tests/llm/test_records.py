"""Chats, archives, vectors and components against brute force and exact round trips."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from playlog.llm import chat, near_vectors, tables, topk, warc
from playlog.llm.components import components
from playlog.workspace import new_folder

EVENTS = "conv_id long, turn long, seq long, kind string, role string, text string"


def test_log_is_folded_into_final_messages(spark):
    # A chat made up for the test.
    rows = [
        (1, 0, 0, "message", "user", "Hi"),
        (1, 1, 5, "delta", "assistant", "lo"),
        (1, 1, 4, "message", "assistant", "Hel"),
        (1, 0, 9, "edit", "user", "Hi there"),
        (1, 2, 1, "message", "assistant", "bad"),
        (1, 2, 2, "regenerate", "assistant", None),
        (1, 2, 3, "delta", "assistant", "good"),
        (1, 3, 0, "message", None, None),
        (1, 3, 0, "message", None, None),
        (None, None, None, "delta", "user", "alone"),
    ]
    found = {r.conv_id: [(m.role, m.text) for m in r.messages] for r in chat.replay(spark.createDataFrame(rows, EVENTS)).collect()}
    assert found == {
        1: [("user", "Hi there"), ("assistant", "Hello"), ("assistant", "good"), ("", ""), ("", "")],
        None: [("user", "alone")],
    }


def test_control_strings_in_texts_survive(spark):
    # Texts made up to look like the marks of the format.
    texts = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|>", "<\\\\|", "a\\<|", "", "\n<", "|>"]
    rows = [(1, i, 0, "message", role, t) for i, t in enumerate(texts) for role in ("assistant", "us\ner<|")]
    rendered = chat.render(chat.replay(spark.createDataFrame(rows, EVENTS)))
    row = rendered.withColumn("formatted", F.array_join(F.transform("parts", lambda p: p["text"]), "")).withColumn("back", chat.parse("formatted")).first()
    assert row.back == row.messages
    assert [p.text for p in row.parts if p.loss] == [t.replace("<\\\\|", "<\\\\\\|").replace("<\\|im", "<\\\\|im").replace("<|", "<\\|") for t in texts]
    assert row.formatted.count("<|im_end|>\n") == len(rows)


def test_archives_give_every_page_back(spark):
    html = ["<p>one</p>", "<p>two</p>\r\n\r\nWARC/1.1\r\n", "<p>one</p>", None, "", "é" * 5000]
    urls = ["http://www.Example.org/a?b", 'https://example.org/"q"\r\nx: y', None, "", "not a url", "http://www.Example.org/a?b"]
    pages = spark.createDataFrame([(i, u, h, "x") for i, (u, h) in enumerate(zip(urls, html, strict=True))], "page_id long, url string, html string, key string")
    folder = new_folder(spark, "archives")
    warc.write_archives(pages, folder)
    found = {r.page_id: r for r in warc.read_pages(spark, folder, pages).collect()}
    assert {i: r.url for i, r in found.items()} == dict(enumerate(urls))
    assert {i: r.refers_to for i, r in found.items()} == {0: 2, 1: None, 2: None, 3: 4, 4: None, 5: None}
    assert all(r.payload == ((html[i] or "") if r.record_type == "response" else None) for i, r in found.items())
    assert all(r.payload_bytes == len((html[i] or "").encode()) for i, r in found.items())
    some = warc.read_pages(spark, folder, spark.createDataFrame([("https://www.example.org/a?b",), ("http://nowhere/",)], "url string"))
    assert sorted(r.page_id for r in some.collect()) == [0, 5]
    assert pages.where("page_id = 0").select(warc.url_key("url")).first()[0] == "org,example,www)/a?b"
    empty = new_folder(spark, "archives")
    warc.write_archives(pages.limit(0), empty)
    assert warc.read_pages(spark, empty, pages).count() == 0


def test_captures_of_one_url_are_read_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK", 10)
    monkeypatch.setattr(warc, "HELD", 100)
    pages = spark.range(400).select(F.col("id").alias("page_id"), F.when(F.col("id") % 4 == 0, F.concat(F.lit("http://a.org/"), "id")).alias("url"), F.concat(F.lit("page "), "id").alias("html"))
    folder = new_folder(spark, "archives")
    warc.write_archives(pages, folder)
    rows = warc.read_pages(spark, folder, pages).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.page_id, r.payload) for r in rows) == [(i, f"page {i}") for i in range(400)]
    assert len({r.task for r in rows if r.url is None}) > 4


VECTORS = "vec_id long, embedding array<float>, v int"
ODD_VECTORS = [None, [], [0.0] * 8, [1.0, None] + [0.0] * 6, [float("nan")] * 8, [float("inf")] * 8, [0.5, 0.5]]


def vectors(spark, count: int):
    random = np.random.default_rng(2)
    centres = random.standard_normal((8, 8))
    rows = [(centres[i % 8] + random.standard_normal(8) * (0.02 if i % 3 else 0.5)).tolist() for i in range(count)]
    rows += [rows[0], rows[0], *ODD_VECTORS]
    return spark.createDataFrame([(i, r, 0) for i, r in enumerate(rows)], VECTORS).coalesce(3)


def whole(rows):
    kept = [r for r in rows if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all()]
    return np.array([r.vec_id for r in kept]), np.array([list(r.embedding) + [0.0] * (8 - len(r.embedding)) for r in kept])


def test_top_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK", 50)
    df = vectors(spark, 300)
    ids, x = whole(df.collect())
    ints = np.floor(x * 256).astype(int)
    expected = set()
    for q in np.flatnonzero(ids % 5 == 0):
        scores = ints @ ints[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        expected |= {(ids[q], rank + 1, ids[i], scores[i]) for rank, i in enumerate(best)}
    assert {tuple(r) for r in topk.top_products(df, F.col("vec_id") % 5 == 0).collect()} == expected
    assert topk.top_products(df.limit(0), F.lit(True)).count() == 0
    assert topk.top_products(df.where("vec_id < 3"), F.lit(True)).count() == 6


def test_vectors_go_only_to_queries_they_may_serve(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK", 50)
    random = np.random.default_rng(5)
    centres = random.standard_normal((10, 16)) * 4
    x = np.array([centres[i % 10] + random.standard_normal(16) * 0.05 for i in range(1000)])
    df = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "vec_id long, embedding array<double>")
    rows = topk._scaled(df, F.col("vec_id") % 3 == 0, "vec_id", "embedding")
    sent = topk.gathered(rows, 5).where("not asks").groupBy("share").count().collect()
    assert len(sent) == 7
    assert sum(r["count"] for r in sent) < 7 * 1000 / 2
    ints = np.floor(x * 256).astype(int)
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in topk.top_products(df, F.col("vec_id") % 3 == 0).collect()}
    for q in range(0, 1000, 3):
        scores = ints @ ints[q]
        best = [i for i in np.lexsort((np.arange(1000), -scores)) if i != q][:5]
        assert [found[q, n] for n in range(1, 6)] == [(i, scores[i]) for i in best]


def test_only_vectors_with_similar_codes_are_fetched(spark):
    random = np.random.default_rng(6)
    x = random.standard_normal((2000, 64))
    x[1:200:2] = x[0:200:2] + random.standard_normal((100, 64)) * 0.1
    signs = x @ near_vectors.learn_rotation(x, 120) > 0
    codes = signs.reshape(2000, 20, 6) @ (1 << np.arange(6))
    coded = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(codes)], "id long, codes array<int>")
    rows = near_vectors.hamming_near(coded, 6).collect()
    pairs = {i for i in range(0, 200, 2) if (codes[i] == codes[i + 1]).any()}
    assert pairs | {i + 1 for i in pairs} <= {r.id for r in rows}
    assert len(rows) < 400


def test_near_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 40)
    monkeypatch.setattr(near_vectors, "MISSED", 1e-6)
    df = vectors(spark, 300)
    ids, x = whole(df.collect())
    length = np.linalg.norm(x, axis=1)
    ids, x = ids[length > 0], x[length > 0] / length[length > 0][:, None]
    near = x @ x.T >= 0.9
    np.fill_diagonal(near, False)
    lowest, before = ids, None
    while before is None or (lowest != before).any():
        before = lowest
        lowest = np.minimum(lowest, np.where(near, lowest, 10**9).min(axis=1))
    links, part = dict(zip(ids, near.sum(axis=1), strict=True)), dict(zip(ids, lowest, strict=True))
    rows = near_vectors.near_duplicates(df).collect()
    assert len(rows) == df.count()
    for r in rows:
        assert (r.n_links, r.component_id) == (links.get(r.vec_id, 0), part.get(r.vec_id, r.vec_id))
        assert r.kept == (r.vec_id == r.component_id)
    assert near_vectors.near_duplicates(df.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i + 1, i) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (None, 3)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_a_long_chain_settles_in_few_steps(spark, monkeypatch):
    written, save = [], tables.saved
    monkeypatch.setattr("playlog.llm.components.saved", lambda df, name: written.append(name) or save(df, name))
    chain = spark.range(1000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(r.id, r.component) for r in components(chain).collect()} == {(i, 0) for i in range(1001)}
    assert len(written) < 20
