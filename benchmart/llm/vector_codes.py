"""Short codes for embeddings: each part of a vector is replaced by the number of a codebook entry.

Codebooks are fitted by repeated assignment and averaging.  The nearest entry is found by
equal-average search: entries are sorted by the sum of their components, and the search goes
outward from the part's own sum.  For two parts of n components, the squared gap between their
sums is at most n times their squared distance, so the search ends once the gap alone rules out
all entries that are left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benchmart.llm.storage import small, stored
from benchmart.llm.vectors import whole_numbers

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
SIZE = 64

_FAR = np.int64(1 << 32)  # beyond any gap between two sums


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part the number of the nearest entry and its squared distance; ties go to the lower number."""
    width = parts.shape[1]
    order = np.argsort(entries.sum(axis=1), kind="stable")
    sums = np.concatenate([[-_FAR], entries.sum(axis=1)[order], [_FAR]])
    own = parts.sum(axis=1)
    right = np.searchsorted(sums, own)
    left = right - 1
    number = np.zeros(len(parts), np.int64)
    best = np.full(len(parts), (1 << 62) // width, np.int64)
    open_ = np.arange(len(parts))
    while len(open_):
        below, above = own[open_] - sums[left[open_]], sums[right[open_]] - own[open_]
        gap = np.minimum(below, above)
        go = (gap < _FAR >> 1) & (gap * gap <= best[open_] * width)
        open_, down = open_[go], (below <= above)[go]
        entry = order[np.where(down, left[open_], right[open_]) - 1]
        distance = ((parts[open_] - entries[entry]) ** 2).sum(axis=1)
        better = (distance < best[open_]) | ((distance == best[open_]) & (entry < number[open_]))
        number[open_[better]], best[open_[better]] = entry[better], distance[better]
        left[open_[down]] -= 1
        right[open_[~down]] += 1
    return number, best


def _parts(batch: pa.RecordBatch, codebooks: np.ndarray) -> np.ndarray:
    """The batch's vectors as an array by vector, part and component."""
    flat = batch.column("embedding").flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.int64).reshape(batch.num_rows, codebooks.shape[0], codebooks.shape[2])


def averaged(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean of its parts, rounded down; an entry without parts stays."""
    parts, entries, width = codebooks.shape

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, width), np.int64)
        for batch in batches:
            cut = _parts(batch, codebooks)
            for part in range(parts):
                number, _ = nearest_entries(cut[:, part], codebooks[part])
                counts[part] += np.bincount(number, minlength=entries)
                np.add.at(sums[part], number, cut[:, part])
        part, entry = np.nonzero(counts)
        columns = {"part": part, "entry": entry, "n": counts[part, entry]} | {f"sum{k}": sums[part, entry, k] for k in range(width)}
        yield pa.RecordBatch.from_pydict(columns)

    names = ["n", *[f"sum{k}" for k in range(width)]]
    rows = vectors.select("embedding").mapInArrow(partial_sums, ", ".join(f"{c} bigint" for c in ["part", "entry", *names]))
    new = codebooks.copy()
    for part, entry, count, *totals in rows.groupBy("part", "entry").agg(*[F.sum(c) for c in names]).collect():
        new[part, entry] = [total // count for total in totals]
    return new


def encoded(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Code and error of every vector, with its id and label."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = _parts(batch, codebooks)
            found = [nearest_entries(cut[:, part], codebooks[part]) for part in range(len(codebooks))]
            numbers = np.stack([number for number, _ in found], axis=1).astype(np.uint8)
            error = np.sum([distance for _, distance in found], axis=0, dtype=np.int64)
            codes = pa.array([row.tobytes().hex() for row in numbers], pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), codes, pa.array(error)], names=["vec_id", "label", "code", "error"]
            )

    kinds = {name: vectors.schema[name].dataType.simpleString() for name in ("vec_id", "label")}
    return vectors.mapInArrow(run, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error bigint")


def compressed(
    embeddings: DataFrame,
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: int = SCALE,
    size: int = SIZE,
) -> DataFrame:
    """Code, error and the error summed over its label for every usable vector.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``; other columns are ignored.
    ``entries`` is at most 256, and ``parts`` divides ``size``.  Vectors that are null, of another
    size, or hold a null or non-finite component have no row.  Codebooks start from the smallest
    ids (null ids last, ties by the vector); with fewer vectors than ``entries`` they are shorter,
    and without any the result is empty.  Null labels are summed together.  Repeated rows count as
    often as they occur.  A sum that 64 bits cannot hold is null.
    """
    vectors = stored(whole_numbers(embeddings.select("vec_id", "label", "embedding"), scale, size), "vectors")
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).collect()
    codebooks = np.array([row.embedding for row in first], np.int64).reshape(len(first), parts, size // parts).swapaxes(0, 1)
    for _ in range(rounds if first else 0):
        before, codebooks = codebooks, averaged(vectors, codebooks)
        if np.array_equal(before, codebooks):  # further rounds would change nothing
            break
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    codes = stored(encoded(vectors, codebooks), "vector-codes")
    sums = stored(codes.groupBy(F.col("label").alias("of_label")).agg(F.try_sum("error").alias("label_error")), "label-errors")
    return codes.join(small(sums), F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
