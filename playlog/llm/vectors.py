"""Vectors as binary columns, and groups of rows that stream through a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def as_array(column: pa.Array, kind: type = np.float64) -> tuple[np.ndarray, np.ndarray]:
    """Vectors as rows of an array, and which of them are whole.

    A vector is whole if it isn't null or empty and all its components are finite. Shorter
    vectors are filled up with zeros. Rows that aren't whole are zeros.
    """
    vectors = column.to_pylist()
    whole = np.array([bool(v) and None not in v for v in vectors], bool)
    out = np.zeros((len(vectors), max((len(v) for v in vectors if v), default=1)), np.float64)
    for i in np.flatnonzero(whole):
        out[i, : len(vectors[i])] = vectors[i]
    finite = np.isfinite(out).all(axis=1)
    out[~finite] = 0
    return out.astype(kind), whole & finite


def packed(rows: np.ndarray) -> pa.Array:
    """Each row of an array as bytes."""
    return pa.array([row.tobytes() for row in rows], pa.binary())


def unpacked(column: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    """Rows packed by ``packed``. Shorter ones are filled up with zeros."""
    rows = [np.frombuffer(x.as_buffer(), kind) for x in column]
    width = max(map(len, rows), default=0)
    if all(len(r) == width for r in rows):
        return np.array(rows, kind).reshape(len(rows), width)
    return np.array([np.pad(r, (0, width - len(r))) for r in rows], kind)


def groups(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """The groups of rows with equal values in the first ``keys`` columns, from rows sorted by them."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [np.asarray(batch.column(i)) for i in range(keys)]
        new = np.flatnonzero(np.logical_or.reduce([c[1:] != c[:-1] for c in columns])) + 1
        starts = [0, *new.tolist(), batch.num_rows]
        for begin, end in zip(starts, starts[1:], strict=False):
            key = tuple(c[begin] for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(begin, end - begin))
            last = key
    if held:
        yield pa.Table.from_batches(held)
