"""Clusters of embeddings around centroids (k-means), in DataFrame expressions only.

The centroids are literals of the plan.  ``zip_with`` and ``aggregate`` compute a vector's squared
distance to each, ``array_min`` over (distance, number) chooses the cluster, and sums of the
vector's components per cluster give the next centroids.  Only those sums, one row for each
cluster, reach the driver.  All arithmetic is on whole numbers, so a task that runs again, on
any machine, finds the same clusters.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from benchmart.llm.storage import stored
from benchmart.llm.vectors import whole_numbers

CLUSTERS = 8
ROUNDS = 10
SCALE = 1024
SIZE = 64

_RESULT = (
    "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
)


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """The vectors whose ids have the smallest hashes; ids that are null come last, ties go by the vector."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(drawn.asc_nulls_last(), "embedding").limit(clusters).select("embedding").collect()
    return [list(row.embedding) for row in rows]


def nearest(centroids: list[list[int]]) -> Column:
    """The smallest squared distance from ``embedding`` to a centroid, with the centroid's number; ties go to the smaller."""

    def distance(centroid: list[int]) -> Column:
        gaps = F.zip_with("embedding", F.lit(centroid), lambda x, c: x.cast("bigint") - c)
        return F.aggregate(gaps, F.lit(0).cast("bigint"), lambda total, gap: total + gap * gap)

    return F.array_min(
        F.array(*[F.struct(distance(c).alias("distance"), F.lit(k).alias("cluster")) for k, c in enumerate(centroids)])
    )


def moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid replaced by the mean of its vectors, rounded down; one without vectors stays."""
    sums = [F.sum(F.get("embedding", F.lit(k))).alias(f"sum{k}") for k in range(len(centroids[0]))]
    by_cluster = vectors.groupBy(nearest(centroids)["cluster"].alias("cluster"))
    new = list(centroids)
    for cluster, count, *totals in by_cluster.agg(F.count(F.lit(1)), *sums).collect():
        new[cluster] = [total // count for total in totals]
    return new


def clustered(
    embeddings: DataFrame,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    scale: int = SCALE,
    size: int = SIZE,
    seed: int = 3,
) -> DataFrame:
    """Cluster, squared distance and the sums of distances for every usable vector.

    ``embeddings`` has ``vec_id`` and ``embedding``; other columns are ignored.  Vectors that are
    null, of another size, or hold a null or non-finite component have no row.  Repeated rows count
    as often as they occur.  With fewer vectors than ``clusters`` there are fewer clusters, and
    without any the result is empty.  A sum that 64 bits cannot hold is null.
    """
    spark = embeddings.sparkSession
    vectors = stored(whole_numbers(embeddings.select("vec_id", "embedding"), scale, size), "vectors")
    centroids = first_centroids(vectors, clusters, seed)
    if not centroids:
        return spark.createDataFrame([], _RESULT)
    for _ in range(rounds):
        before, centroids = centroids, moved(vectors, centroids)
        if centroids == before:  # further rounds would change nothing
            break
    assigned = vectors.select("vec_id", nearest(centroids).alias("nearest")).select("vec_id", "nearest.cluster", "nearest.distance")
    assigned = stored(assigned, "clusters")
    inertia = dict(assigned.groupBy("cluster").agg(F.try_sum("distance")).collect())
    known = None not in inertia.values() and sum(inertia.values()) < 1 << 63
    totals = [
        (k, held, sum(inertia.values()) if known else None, hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
        for k, held in inertia.items()
    ]
    side = spark.createDataFrame(totals, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(side), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
