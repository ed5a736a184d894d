"""Clusters and codes of embeddings, compared with plain versions on small made-up vectors."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from benchmart.llm import centroid_clusters, vector_codes

ROW = "vec_id bigint, embedding array<float>, label int, distance string, part string"


def made_up_vectors(count: int, size: int = 64) -> list[tuple]:
    """Vectors around a few centres, with exact copies, coarse values that tie, and unusable ones."""
    draw = random.Random(4)
    centres = [[draw.uniform(-0.3, 0.3) for _ in range(size)] for _ in range(5)]
    rows = []
    for k in range(count):
        centre = centres[k % 5]
        vector = [float(np.float32(round(c + draw.gauss(0, 0.05), 2 if k % 3 else 6))) for c in centre]
        rows.append((k, vector, draw.choice([None, 1, 1, 1, 2]), "own", "own"))
    rows += [rows[7], rows[7]]
    odd = [None, [], [0.5], [0.1] * (size - 1) + [None], [0.1] * (size - 1) + [math.nan], [math.inf] + [0.1] * (size - 1)]
    rows += [(count + k, vector, k, None, None) for k, vector in enumerate(odd)]
    return [*rows, (None, [1e30] + [0.0] * (size - 1), None, None, None)]


def usable(rows: list[tuple], scale: int) -> list[tuple]:
    limit = 1 << 27
    return [
        (i, [max(-limit, min(limit, math.floor(scale * x))) for x in vector], label)
        for i, vector, label, *_ in rows
        if vector and len(vector) == 64 and all(x is not None and math.isfinite(x) for x in vector)
    ]


def squared(a: list[int], b: list[int]) -> int:
    return sum((x - y) ** 2 for x, y in zip(a, b))


def choose(vector: list[int], centres: list[list[int]]) -> tuple[int, int]:
    return min((squared(vector, c), k) for k, c in enumerate(centres))


def means(groups: dict[int, list[list[int]]], centres: list[list[int]]) -> list[list[int]]:
    return [[sum(x) // len(x) for x in zip(*groups[k])] if k in groups else c for k, c in enumerate(centres)]


def grouped(vectors: list[list[int]], centres: list[list[int]]) -> dict[int, list[list[int]]]:
    found: dict[int, list[list[int]]] = {}
    for vector in vectors:
        found.setdefault(choose(vector, centres)[1], []).append(vector)
    return found


def digest(numbers: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


def ordered(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("count", [120, 3])
def test_clusters_equal_a_plain_version(spark, count):
    rows = made_up_vectors(count) if count > 8 else made_up_vectors(8)[:count]
    vectors = usable(rows, 1024)

    def drawn(row: tuple) -> tuple:
        return (row[0] is None, hashlib.sha256(f"3:{row[0]}".encode()).hexdigest(), row[1])

    centres = [v for _, v, _ in sorted(vectors, key=drawn)[:8]]
    for _ in range(10):
        centres = means(grouped([v for _, v, _ in vectors], centres), centres)
    best = [(i, *choose(v, centres)) for i, v, _ in vectors]
    inertia = {k: sum(d for _, d, c in best if c == k) for k in range(len(centres))}
    expected = [(i, c, d, inertia[c], sum(inertia.values()), digest(centres[c])) for i, d, c in best]
    found = centroid_clusters.clustered(spark.createDataFrame(rows, ROW).repartition(3))
    assert ordered(found.collect()) == ordered(expected)


@pytest.mark.parametrize("count", [150, 5])
def test_codes_equal_a_plain_version(spark, count):
    rows = made_up_vectors(count) if count > 8 else made_up_vectors(8)[:count]
    vectors = usable(rows, 4096)
    first = sorted(vectors, key=lambda r: (r[0] is None, r[0] or 0, r[1]))[:16]
    codebooks = []
    for part in range(8):
        cut = [v[part * 8 : part * 8 + 8] for _, v, _ in vectors]
        entries = [v[part * 8 : part * 8 + 8] for _, v, _ in first]
        for _ in range(6):
            entries = means(grouped(cut, entries), entries)
        codebooks.append(entries)
    coded = []
    for i, v, label in vectors:
        best = [choose(v[p * 8 : p * 8 + 8], codebooks[p]) for p in range(8)]
        coded.append((i, label, "".join(f"{k:02x}" for _, k in best), sum(d for d, _ in best)))
    whole = digest([x for entries in codebooks for entry in entries for x in entry])
    expected = [(i, code, error, sum(e for _, other, _, e in coded if other == label), whole) for i, label, code, error in coded]
    found = vector_codes.compressed(spark.createDataFrame(rows, ROW).repartition(3))
    assert ordered(found.collect()) == ordered(expected)


def test_nearest_entries_on_crowded_values():
    draw = np.random.default_rng(5)
    for width in (1, 3, 8):
        parts, entries = draw.integers(-3, 4, (500, width)), draw.integers(-3, 4, (40, width))
        distances = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
        number, best = vector_codes.nearest_entries(parts, entries)
        assert np.array_equal(number, distances.argmin(axis=1)) and np.array_equal(best, distances.min(axis=1))


@pytest.mark.parametrize("operator", [centroid_clusters.clustered, vector_codes.compressed])
def test_tables_without_usable_vectors(spark, operator):
    for rows in ([], [(1, None, None, None, None), (2, [], 1, None, None)]):
        found = operator(spark.createDataFrame(rows, ROW))
        assert found.collect() == [] and found.columns[0] == "vec_id"
