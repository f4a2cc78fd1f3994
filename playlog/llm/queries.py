"""The operators over the tables of a dataset folder: ``documents``, ``pages``, ``embeddings`` and ``labels``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm import bpe, extract, infill, mixing, near_text, near_vectors, quality, rank_bpe, secrets, topk, warc
from playlog.llm.tables import saved
from playlog.workspace import new_folder

#: A document counts as good from this score.
GOOD = 0.3


def vocabulary() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_ranks() -> str:
    """The token ranks for many languages in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, decode it again, and return digests of both."""
    encoded = bpe.encode(_table(spark, root, "documents").select("doc_id", "text"), vocabulary()).drop("text")
    return bpe.token_digests(bpe.decode(encoded, vocabulary()))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, root, "pages").select("page_id", "url", "html")
    return extract.extract(pages, extract.learn_weights(pages)).withColumn("n_chars", F.length("text").cast("long"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document a mix of one and a half times the corpus takes."""
    return mixing.mix_sizes(_table(spark, root, "documents"))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near duplicates of every document, and whether it is the one to keep."""
    classes = near_text.near_duplicates(_table(spark, root, "documents"))
    return classes.select("doc_id", "class_id", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"))


def held_out() -> F.Column:
    """Whether a document is kept from training: a fifth, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def scored(spark: SparkSession, documents: DataFrame, root: str, name: str = "score") -> DataFrame:
    """``documents`` with a quality score in column ``name``, learned from the labelled documents that aren't held out."""
    labels = _table(spark, root, "labels").where(~held_out()).select("doc_id", F.col("quality").cast("int").alias("label"))
    return quality.score(documents, quality.learn(labels, _table(spark, root, "documents")), name=name)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document."""
    scores = scored(spark, _table(spark, root, "documents").select("doc_id", "text"), root)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five highest inner products for every fiftieth vector, against all vectors."""
    return topk.top_products(_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """The secrets in every document."""
    found = secrets.scan(_table(spark, root, "documents").select("doc_id", "text")).drop("text")
    return secrets.span_digests(saved(found, "secret-spans"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to web archives and read them back through their index."""
    pages, folder = _table(spark, root, "pages"), new_folder(spark, "archives")
    warc.write_archives(pages, folder)
    return warc.read_pages(spark, folder, pages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def vector_classes(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of near-duplicate vectors."""
    return near_vectors.near_duplicates(_table(spark, root, "embeddings"))


def rank_encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document by token ranks, decode it again, and return digests of both."""
    encoded = rank_bpe.encode(_table(spark, root, "documents").select("doc_id", "text"), token_ranks())
    return bpe.token_digests(rank_bpe.decode(encoded, token_ranks()))


def infilled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its middle moved to the end, and the text restored from that, as digests."""
    return infill.infill_digests(infill.fill_in_middle(_table(spark, root, "documents").select("doc_id", "text")))
