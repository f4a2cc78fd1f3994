"""Byte-level BPE by token ranks, many words at once.

The vocabulary gives each token a rank, which is its id; two neighbouring tokens merge if
their bytes together are a token. Distinct words of similar length are the rows of a padded
matrix. In each round every row merges its leftmost pair of lowest rank and closes the gap,
until its pairs make no token. The ranks of pairs are looked up in a hash table.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.llm.bpe import STRETCHES, WORDS

#: The rank of a pair that is no token.
NONE = np.iinfo(np.int32).max
#: Widths of the matrices. A longer word is a row of its own.
WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128)
#: Rows of a matrix.
ROWS = 1 << 14
#: Stretches of text remembered by a Python worker. Beyond that it forgets them all and starts anew.
REMEMBERED = 200_000
#: Texts split at once.
TOGETHER = 500
#: Steps from a pair's own place in the hash table within which it is stored.
STEPS = 32
ODD = np.uint64(0x9E3779B97F4A7C15)


class PairRanks:
    """The rank of the token that two tokens form, in a hash table with open addresses."""

    def __init__(self, ranks: dict[bytes, int]):
        self.base = max(ranks.values()) + 2
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * self.base + right] = rank
        keys, values = np.array(list(pairs), np.int64), np.array(list(pairs.values()), np.int32)
        bits = max(4, len(pairs).bit_length() + 1)
        while not self._filled(keys, values, bits):
            bits += 1

    def _filled(self, keys: np.ndarray, values: np.ndarray, bits: int) -> bool:
        """Store all pairs in ``2 ** bits`` places, or tell that some found none near their own."""
        self.shift, self.last = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.values = np.full(1 << bits, -1, np.int64), np.full(1 << bits, NONE, np.int32)
        left = np.arange(len(keys))
        for step in range(STEPS):
            place = self._place(keys[left], step)
            free = np.flatnonzero(self.keys[place] == -1)
            taken, winner = np.unique(place[free], return_index=True)
            stored = free[winner]
            self.keys[taken], self.values[taken] = keys[left[stored]], values[left[stored]]
            left = np.delete(left, stored)
            if not len(left):
                return True
        return False

    def _place(self, keys: np.ndarray, step: int) -> np.ndarray:
        return (((keys.view(np.uint64) * ODD) >> self.shift).astype(np.int64) + step) & self.last

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair; ``NONE`` where it is no token."""
        keys = (left.astype(np.int64) * self.base + right).ravel()
        place = self._place(keys, 0)
        held = self.keys[place]
        found = np.where(held == keys, self.values[place], np.int32(NONE))
        open_ = np.flatnonzero((held != keys) & (held != -1))
        for step in range(1, STEPS):
            if not len(open_):
                break
            wanted = keys[open_]
            place = self._place(wanted, step)
            held = self.keys[place]
            hit = held == wanted
            found[open_[hit]] = self.values[place[hit]]
            open_ = open_[~hit & (held != -1)]
        return found.reshape(left.shape)


class Ranks:
    """A vocabulary of token ranks: lines of a base64 token and its rank."""

    def __init__(self, content: bytes):
        lines = (line.split() for line in content.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.pieces = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.pieces[rank] = token
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.pairs = PairRanks(self.ranks)
        self.padding = len(self.pieces)
        self.seen: dict[str, bytes] = {}

    def encode_words(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        """The token ids of each distinct word, as packed integers."""
        found, by_width = {}, {width: [] for width in WIDTHS}
        for word in set(words):
            if word in self.ranks:
                found[word] = np.int32(self.ranks[word]).tobytes()
            elif len(word) > WIDTHS[-1]:
                found[word] = self._merge_long(word)
            else:
                by_width[next(w for w in WIDTHS if len(word) <= w)].append(word)
        for width, rows in by_width.items():
            for at in range(0, len(rows), ROWS):
                self._merge_rows(rows[at : at + ROWS], width, found)
        return found

    def _merge_rows(self, words: list[bytes], width: int, found: dict[bytes, bytes]) -> None:
        letters = np.array(words, f"S{width}").view(np.uint8).reshape(len(words), width)
        beyond = np.arange(width) >= np.fromiter(map(len, words), np.int64, len(words))[:, None]
        tokens = np.where(beyond, np.int32(self.padding), self.bytes[letters])
        ranks, row = self.pairs(tokens[:, :-1], tokens[:, 1:]), np.arange(len(words))
        while len(row):
            at = ranks.argmin(1)
            lowest = ranks[np.arange(len(row)), at]
            done = lowest == NONE
            if done.any():
                for i, ids in zip(row[done].tolist(), tokens[done], strict=True):
                    found[words[i]] = ids[ids != self.padding].tobytes()
                tokens, ranks, row, at, lowest = (x[~done] for x in (tokens, ranks, row, at, lowest))
                if not len(row):
                    break
            each, columns = np.arange(len(row)), np.arange(tokens.shape[1])
            tokens[each, at] = lowest
            tokens = tokens[columns != at[:, None] + 1].reshape(len(row), -1)
            ranks = ranks[columns[:-1] != at[:, None]].reshape(len(row), -1)
            if not ranks.shape[1]:
                ranks = np.full((len(row), 1), NONE, np.int32)
                continue
            after, before = np.flatnonzero(at < ranks.shape[1]), np.flatnonzero(at > 0)
            ranks[after, at[after]] = self.pairs(lowest[after], tokens[after, at[after] + 1])
            ranks[before, at[before] - 1] = self.pairs(tokens[before, at[before] - 1], lowest[before])

    def _merge_long(self, word: bytes) -> bytes:
        """One long word. All repeats of its lowest pair merge in one round, up to one that makes a pair still lower."""
        tokens = self.bytes[np.frombuffer(word, np.uint8)]
        while len(tokens) > 1:
            ranks = self.pairs(tokens[:-1], tokens[1:])
            lowest = ranks.min()
            if lowest == NONE:
                break
            at = np.flatnonzero(ranks == lowest)
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
            at = at[(at - at[run]) % 2 == 0]  # of overlapping pairs, every second one
            padded = np.concatenate([[self.padding], tokens, [self.padding] * 2]).astype(np.int32)
            before = np.where(np.diff(at, prepend=-2) == 2, lowest, padded[at])
            merged = np.full(len(at), lowest, np.int32)
            made = np.minimum(self.pairs(before, merged), self.pairs(merged, padded[at + 3]))
            lower = np.flatnonzero(made < lowest)
            if len(lower):
                at = at[: lower[0] + 1]
            tokens = tokens.copy()
            tokens[at] = lowest
            tokens = np.delete(tokens, at + 1)
        return tokens.tobytes()

    def _learn(self, stretches: set[str]) -> None:
        single = {s: s.encode() for s in stretches if s.lstrip(" ").isalpha()}
        split = {s: [w.encode() for w in WORDS.findall(s)] for s in stretches - single.keys()}
        tokens = self.encode_words(chain(single.values(), *split.values()))
        self.seen.update({s: tokens[word] for s, word in single.items()})
        self.seen.update({s: b"".join([tokens[w] for w in words]) for s, words in split.items()})

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as packed integers."""
        split = [STRETCHES.findall(text) for text in texts]
        if new := set().union(*split) - self.seen.keys():
            if len(self.seen) > REMEMBERED:
                self.seen.clear()
                new = set().union(*split)
            self._learn(new)
        return [b"".join(map(self.seen.__getitem__, stretches)) for stretches in split]


@lru_cache(maxsize=2)
def _ranks(content: bytes) -> Ranks:
    return Ranks(content)


def _with_ranks(df: DataFrame, path: str, work: Callable[[Ranks, pa.Array], pa.Array], kind: str) -> Callable[[Column], Column]:
    """``work`` as a column function; the vocabulary is read on the driver and sent along, as it doesn't grow with the rows."""
    content = df.sparkSession.sparkContext.broadcast(Path(path).read_bytes())

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ranks = _ranks(content.value)
        for column in columns:
            yield work(ranks, column)

    return F.arrow_udf(run, kind)


def _encoded(ranks: Ranks, texts: pa.Array) -> pa.Array:
    found = []
    for at in range(0, len(texts), TOGETHER):
        found += ranks.encode([text or "" for text in texts.slice(at, TOGETHER).to_pylist()])
    ends = np.cumsum([0, *map(len, found)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))


def _decoded(ranks: Ranks, ids: pa.Array) -> pa.Array:
    piece = ranks.pieces.__getitem__
    return pa.array([b"".join(map(piece, row.values.to_numpy().tolist() if row.is_valid else ())) for row in ids], pa.binary())


def encode(df: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of each row's whole text, without special tokens.

    ``vocabulary`` is the path of a file of token ranks that has all single bytes. A null or
    empty text has no ids. An existing column named ``ids`` is replaced.
    """
    return df.withColumn(ids, _with_ranks(df, vocabulary, _encoded, "array<int>")(F.col(text)))


def decode(df: DataFrame, vocabulary: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that each row's token ids spell. Null ids give none."""
    return df.withColumn(decoded, _with_ranks(df, vocabulary, _decoded, "binary")(F.col(ids)))
