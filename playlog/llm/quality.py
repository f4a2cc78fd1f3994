"""Quality scores of documents from hashed word n-grams.

A logistic regression is trained with follow-the-regularised-leader updates, which
keep most weights at zero, and scores a text as a sparse dot product. Words count
both as written and by form (case, digits and marks), so marks and habits of
writing carry over to words that training hasn't seen.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Hash slots, a power of two.
SLOTS = 1 << 18
#: Most labelled documents that the model learns from.
SAMPLE = 8000
#: Words remembered by a Python worker. Beyond that it forgets them all and starts anew.
REMEMBERED = 200_000
LETTERS = [(re.compile(r"[A-ZÀ-ÖØ-Þ]+"), "A"), (re.compile(r"[^\W\d_A]+"), "a"), (re.compile(r"\d+"), "9"), (re.compile(r"([^\w\s])\1+"), r"\1\1")]


def _word(word: str) -> int:
    """The hash of a word in the upper half, of its form in the lower."""
    if word.isalpha() and (word.islower() or word[1:].islower()):
        form = "a" if word.islower() else "Aa"
    else:
        form = word
        for pattern, letter in LETTERS:
            form = pattern.sub(letter, form)
    return (xxhash.xxh32_intdigest(word) << 32) | xxhash.xxh32_intdigest(form)


class _Words(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = value = _word(word)
        return value


_WORDS = _Words()


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash slots of a text's n-grams and their weights, which have length 1.

    N-grams are single words, and up to three forms in a row; a word that repeats the one
    before it has a form of its own. A text without words has only the slot that every
    text has.
    """
    words = text.split()
    both = np.fromiter(map(_WORDS.__getitem__, words), np.uint64, len(words))
    forms = both & np.uint64(0xFFFFFFFF)
    forms[1:][both[1:] == both[:-1]] = 1
    mixed = forms * np.uint64(0x9E3779B97F4A7C15) + np.uint64(7)
    pairs = mixed[1:] + forms[:-1] * np.uint64(0xC2B2AE3D27D4EB4F)
    triples = pairs[1:] + forms[:-2] * np.uint64(0x165667B19E3779F9)
    grams = np.concatenate([both >> np.uint64(32), mixed, pairs, triples]) * np.uint64(0xD6E8FEB86659FD93)
    slots, counts = np.unique((grams >> np.uint64(64 - SLOTS.bit_length() + 1)).astype(np.int32), return_counts=True)
    slots, values = np.append(slots, np.int32(SLOTS)), np.append(np.sqrt(counts), 0.0)
    values[-1] = max(1.0, np.sqrt(values @ values))
    return slots, (values / np.sqrt(values @ values)).astype(np.float32)


def train(rows: Iterable[tuple[np.ndarray, np.ndarray, int]], passes: int = 4, alpha: float = 2.0, beta: float = 1.0, l1: float = 0.1, l2: float = 0.01) -> np.ndarray:
    """Weights of the slots, by follow-the-regularised-leader updates per slot and row."""
    rows = list(rows)
    z, n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)

    def weights(slots):
        pull = z[slots]
        return np.where(np.abs(pull) <= l1, 0.0, (np.sign(pull) * l1 - pull) / ((beta + np.sqrt(n[slots])) / alpha + l2))

    for _ in range(passes):
        for slots, values, label in rows:
            w = weights(slots)
            gradient = (1 / (1 + np.exp(-np.clip(w @ values, -35, 35))) - label) * values
            squares = gradient * gradient
            z[slots] += gradient - (np.sqrt(n[slots] + squares) - np.sqrt(n[slots])) / alpha * w
            n[slots] += squares
    return weights(np.arange(SLOTS + 1)).astype(np.float32)


def score_text(text: str, weights: np.ndarray) -> float:
    slots, values = features(text)
    return float(1 / (1 + np.exp(-np.clip(weights[slots] @ values, -35, 35))))


def learn(labelled: DataFrame, documents: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """Fit the model on at most ``sample`` labelled documents, chosen by a hash of their id.

    ``labelled`` has ``doc_id`` and ``label`` (0 or 1). Without any label every score is 0.5.
    """
    chosen = labelled.where("doc_id is not null and label is not null").select("doc_id", "label").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(text or "") for text in batch.column(1).to_pylist()]
            columns = [batch.column(0), pa.array([f[0] for f in found], pa.list_(pa.int32())), pa.array([f[1] for f in found], pa.list_(pa.float32())), batch.column(2)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "slots", "values", "label"])

    rows = texts.mapInArrow(extract, "doc_id long, slots array<int>, values array<float>, label int").toPandas()
    rows = rows.sort_values(["doc_id", "label"], key=lambda c: c * 0x9E3779B1 % 0xFFFFFFFB if c.name == "doc_id" else c, kind="stable")
    return train(zip(map(np.asarray, rows["slots"]), map(np.asarray, rows["values"]), rows["label"], strict=True))


def score(df: DataFrame, weights: np.ndarray, text: str = "text", name: str = "score") -> DataFrame:
    """Add the score of each row's whole text: from 0 to 1, higher where label 1 is likelier. A null text counts as empty."""
    model = df.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text)).to_pylist()
            scores = pa.array([score_text(x or "", model.value) for x in texts], pa.float64())
            kept = [i for i, n in enumerate(batch.schema.names) if n != name]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), scores], [*(batch.schema.names[i] for i in kept), name])

    fields = [f for f in df.schema.fields if f.name != name]
    return df.mapInArrow(run, T.StructType([*fields, T.StructField(name, T.DoubleType())]))
