"""Byte-pair encoding and decoding of whole texts.

Distinct words are walked as a trie: sorted words visit its nodes depth first,
so a word starts from the states that it shares with the word before it. The
state of a node is the last token of its prefix's encoding. That token is
unique: it ends the prefix, and byte-pair merging leaves it beside the last
token of the shorter prefix before it. Following the states back from a word's
end gives its tokens.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Unicode white space.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The split rule of byte-level BPE vocabularies.
WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
#: Stretches between white space. No word crosses their ends, so each is split and encoded once.
STRETCHES = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Stretches remembered by a Python worker. Beyond that it forgets them all and starts anew.
REMEMBERED = 200_000
#: Texts split at once: their words share the walk of one trie.
TOGETHER = 500
#: Rows handed on at once, so that a worker holds the ids of few texts.
BATCH = 2500


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def token_bytes(spec: dict) -> list[bytes]:
    """The bytes that each token id stands for."""
    letters, added = _byte_letters(), {t["content"]: t["id"] for t in spec["added_tokens"]}
    found = {i: bytes(letters[c] for c in t) for t, i in spec["model"]["vocab"].items() if t not in added}
    found |= {i: t.encode() for t, i in added.items()}
    return [found.get(i, b"") for i in range(max(found) + 1)]


def decode_ids(pieces: list[bytes], ids: Iterable[int]) -> str:
    """The text of the ids; bytes that are no UTF-8 become U+FFFD."""
    return b"".join(map(pieces.__getitem__, ids)).decode("utf-8", "replace")


class Vocabulary:
    """A byte-level BPE vocabulary in the ``tokenizers`` JSON format."""

    def __init__(self, content: str):
        spec = json.loads(content)
        letters = _byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = {as_bytes(t): i for t, i in spec["model"]["vocab"].items() if t not in added}
        self.pieces = token_bytes(spec)
        self.longest = max(map(len, self.ids))
        self.added = added
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = map(as_bytes, merge.split(" ") if isinstance(merge, str) else merge)
            pair = self.ids[left], self.ids[right]
            self.rank[pair] = rank
            self.parts.setdefault(self.ids[left + right], pair)
        self._beside: dict[tuple[int, int], bool] = {}
        self._edges: dict[tuple[int, int], list[tuple[int, float]]] = {}
        self.seen: dict[str, bytes] = {}
        for token, parts in sorted(self.parts.items(), key=lambda x: self.rank[x[1]]):
            if any(self.pieces[p] not in self.ids for p in parts) or self._meet(*parts) != parts:
                del self.ids[self.pieces[token]]  # merging its bytes gives other tokens

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The pieces at one end of a token as it is built, each with the rank of the merge that takes it in."""
        if (token, side) not in self._edges:
            steps, piece, taken = [], token, float("inf")
            while True:
                steps.append((piece, taken))
                if piece not in self.parts:
                    break
                taken = self.rank[self.parts[piece]]
                piece = self.parts[piece][side]
            self._edges[token, side] = steps[::-1]
        return self._edges[token, side]

    def _meet(self, left: int, right: int) -> tuple[int, int] | None:
        """The first two pieces that merge across the border of two tokens, if any do.

        Both tokens are built up from bytes in the order of their merges. Of merges
        with one rank, the leftmost goes first.
        """
        ends, starts = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (end, end_taken), (start, start_taken) = ends[i], starts[j]
            across = self.rank.get((end, start))
            if across is not None and across < end_taken and across <= start_taken:
                return end, start
            if end_taken == start_taken == float("inf"):
                return None
            if end_taken <= start_taken:
                i += 1
            else:
                j += 1

    def beside(self, left: int, right: int) -> bool:
        """Whether merging leaves the two tokens as neighbours."""
        known = self._beside.get((left, right))
        if known is None:
            known = self._beside[left, right] = self._meet(left, right) is None
        return known

    def encode_words(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Each distinct word with its token ids as packed integers, by a depth-first walk of the words' trie."""
        ids, pieces, longest, beside = self.ids, self.pieces, self.longest, self.beside
        path, last = b"", [-1]
        for word in sorted(set(words)):
            shared, most = 0, min(len(path), len(word))
            while shared < most and path[shared] == word[shared]:
                shared += 1
            del last[shared + 1 :]
            start = shared - len(pieces[last[shared]]) if shared else 0
            for end in range(shared + 1, len(word) + 1):
                token = ids.get(word[start:end])  # most often the last token grows by a byte
                if token is None or (start and not beside(last[start], token)):
                    for start in range(end - 1, max(-1, end - longest - 1), -1):
                        token = ids.get(word[start:end])
                        if token is not None and (not start or beside(last[start], token)):
                            break
                    else:
                        raise ValueError("the vocabulary lacks a byte")
                last.append(token)
            path, end, tokens = word, len(word), array("i")
            while end:
                tokens.append(last[end])
                end -= len(pieces[last[end]])
            yield word, tokens[::-1].tobytes()

    def _learn(self, stretches: set[str]) -> None:
        self.seen.update({token: array("i", [i]).tobytes() for token, i in self.added.items()})
        stretches = stretches - self.added.keys()
        single = {s: s.encode() for s in stretches if s.lstrip(" ").isalpha()}
        split = {s: [w.encode() for w in WORDS.findall(s)] for s in stretches - single.keys()}
        tokens = dict(self.encode_words(chain(single.values(), *split.values())))
        self.seen.update({s: tokens[word] for s, word in single.items()})
        self.seen.update({s: b"".join([tokens[w] for w in words]) for s, words in split.items()})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text. Added tokens that a text spells out get their own id."""
        split = [self._stretches(text) for text in texts]
        if new := set().union(*split) - self.seen.keys():
            if len(self.seen) > REMEMBERED:
                self.seen.clear()
                self._beside.clear()
                new = set().union(*split)
            self._learn(new)
        return [np.frombuffer(b"".join(map(self.seen.__getitem__, stretches)), np.int32) for stretches in split]

    def _stretches(self, text: str) -> list[str]:
        if not any(token in text for token in self.added):
            return STRETCHES.findall(text)
        parts = self.added_pattern.split(text)
        return list(chain.from_iterable([part] if i % 2 else STRETCHES.findall(part) for i, part in enumerate(parts)))

    def decode(self, ids: Iterable[int]) -> str:
        """The text of the ids."""
        return decode_ids(self.pieces, ids)


@lru_cache(maxsize=2)
def _vocabulary(content: str) -> Vocabulary:
    return Vocabulary(content)


@lru_cache(maxsize=2)
def _pieces(content: str) -> list[bytes]:
    return token_bytes(json.loads(content))


def encode(df: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of each row's whole text.

    ``vocabulary`` is the path of a byte-level BPE file, read on the driver and sent
    along (a vocabulary is a few MB and doesn't grow with the rows). A null or empty
    text has no ids. An existing column named ``ids`` is replaced.
    """
    return _map_column(df, vocabulary, text, ids, T.ArrayType(T.IntegerType(), False))


def decode(df: DataFrame, vocabulary: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text that each row's token ids spell. Null ids give an empty text."""
    return _map_column(df, vocabulary, ids, text, T.StringType())


def _map_column(df: DataFrame, path: str, given: str, made: str, kind: T.DataType) -> DataFrame:
    vocabulary = df.sparkSession.sparkContext.broadcast(Path(path).read_text("utf-8"))
    encoding = isinstance(kind, T.ArrayType)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v, pieces = (_vocabulary(vocabulary.value), None) if encoding else (None, _pieces(vocabulary.value))
        for batch in (whole.slice(at, BATCH) for whole in batches for at in range(0, whole.num_rows, BATCH)):
            rows = batch.column(batch.schema.get_field_index(given))
            if encoding:
                found = [ids for at in range(0, len(rows), TOGETHER) for ids in v.encode([x or "" for x in rows.slice(at, TOGETHER).to_pylist()])]
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                column = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*found, np.empty(0, np.int32)])))
            else:
                column = pa.array([decode_ids(pieces, x.values.to_numpy().tolist() if x.is_valid else []) for x in rows], pa.string())
            kept = [(n, c) for n, c in zip(batch.schema.names, batch.columns, strict=True) if n != made]
            yield pa.RecordBatch.from_arrays([*(c for _, c in kept), column], [*(n for n, _ in kept), made])

    fields = [f for f in df.schema.fields if f.name != made]
    return df.mapInArrow(run, T.StructType([*fields, T.StructField(made, kind)]))


def token_digests(df: DataFrame) -> DataFrame:
    """One row per text: number of tokens, and digests of its ids and of the decoded text."""
    return df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
