"""Running functions over whole texts in Arrow batches, with bounded memory.

Spark hands a task its rows in Arrow batches, which executor and Python worker both hold;
``map_slices`` limits them to about ``BATCH_BYTES``, unless the session has a limit of its own.
It cuts each batch into runs of rows whose texts take about ``SLICE_BYTES`` together, so the
arrays that a function builds stay small however long the batch is.  A text is never cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = np.zeros(256, bool)
WHITE[[0x20, 9, 10, 11, 12, 13]] = True

#: Bytes that end a word once A to Z are in lower case: all of ASCII but digits and letters.
BREAKS = np.ones(256, bool)
BREAKS[0x30:0x3A] = BREAKS[0x61:0x7B] = BREAKS[0x80:] = False

#: Lower-cases the ASCII letters and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_ODD = 0x9E3779B97F4A7C15


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose texts take at most ``limit`` bytes, or one longer text."""
    first, held = 0, 0
    for row, size in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
        size = size or 0
        if held and held + size > limit:
            yield batch.slice(first, row - first)
            first, held = row, 0
        held += size + 16
    if first < batch.num_rows:
        yield batch.slice(first)


def binary(batch: pa.RecordBatch, column: str) -> list[bytes | None]:
    """The column's UTF-8 bytes; None where it is null."""
    return batch.column(column).cast(pa.large_binary()).to_pylist()


def map_slices(
    df: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str, text: str = "text", limit: int = SLICE_BYTES
) -> DataFrame:
    """Apply ``function`` to slices of rows; it returns columns by name, in the schema's order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, limit):
                columns = function(part)
                yield pa.RecordBatch.from_arrays(
                    [x if isinstance(x, pa.Array) else pa.array(x) for x in columns.values()],
                    names=list(columns),
                )

    settings = df.sparkSession.conf
    if settings.get(BATCH_SETTING, None) is None:
        settings.set(BATCH_SETTING, str(BATCH_BYTES))
    return df.mapInArrow(run, schema)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (an invertible multiply-and-shift finaliser)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


_powers: dict[str, np.ndarray] = {}


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    if len(_powers.get("up", ())) < size:
        size = max(size, SLICE_BYTES + (SLICE_BYTES >> 2))
        with np.errstate(over="ignore"):
            for name, base in (("up", _ODD), ("down", pow(_ODD, -1, 1 << 64))):
                table = np.full(size, base, np.uint64)
                table[0] = 1
                _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


class Words:
    """The words of several texts: places in the joined bytes, a 64-bit hash each, and their text.

    ``data`` holds the texts joined by line feeds, ``start`` and ``end`` the words' places in
    it, ``first`` the index of each text's first word, with the number of words at the end.
    """

    def __init__(self, texts: list[bytes | None], separator: np.ndarray = WHITE, lower: bool = False):
        joined = np.frombuffer(b"\n".join([x or b"" for x in texts]) + b"\n", np.uint8)
        self.lengths = np.array([len(x or b"") for x in texts], np.int64)
        self.offsets = np.concatenate([[0], np.cumsum(self.lengths + 1)])
        self.data = LOWER[joined] if lower else joined
        inside = ~separator[self.data]
        inside[self.offsets[1:] - 1] = False
        edge = np.flatnonzero(np.diff(inside, prepend=False))
        self.start, self.end = edge[::2], edge[1::2]
        self.first = np.searchsorted(self.start, self.offsets)
        self._hash: np.ndarray | None = None

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """For each word the index of its text."""
        return np.repeat(np.arange(len(self.lengths)), self.counts)

    @property
    def hash(self) -> np.ndarray:
        if self._hash is None:
            up, down = _power_table(len(self.data) + 1)
            with np.errstate(over="ignore"):
                sums = np.concatenate([[np.uint64(0)], np.cumsum((self.data + np.uint64(1)) * up[: len(self.data)])])
                self._hash = mix((sums[self.end] - sums[self.start]) * down[self.start] + (self.end - self.start).astype(np.uint64))
        return self._hash


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` neighbouring word hashes."""
    count = max(0, len(hashes) - size + 1)
    out = np.full(count, size, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(size):
            out = (out ^ (out >> np.uint64(31))) * np.uint64(_ODD) + hashes[k : k + count]
        return mix(out)


def sums_by(first: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over the ranges between neighbouring entries of ``first``."""
    totals = np.concatenate([[0], np.cumsum(values)])
    return totals[first[1:]] - totals[first[:-1]]
