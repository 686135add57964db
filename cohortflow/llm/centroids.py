"""Clusters of embedding vectors around centroids, in exact integers and without Python workers.

Each component becomes an integer, so sums and distances are exact and do not depend
on how the rows are partitioned.  The few centroids stand in the plan as literal
arrays: ``zip_with`` and ``aggregate`` give a vector's distance to each, the least
``(distance, number)`` names its cluster, and plain column sums, added up in each task
before the shuffle, give the next centroids.  Only centroids and their sums, bounded by
the number of clusters, reach the driver.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.columns import stored

CLUSTERS = 8
ROUNDS = 10
SIZE = 64
SCALE = 1024
SEED = 3


def integers(vector: str, size: int = SIZE, scale: int = SCALE) -> Column:
    """The components of a vector as integers ``floor(scale * x)``; NULL unless it has ``size`` finite ones."""
    x = F.col(vector).cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return F.when((F.size(x) == size) & finite, F.transform(x, lambda c: F.floor(c * scale)))


def nearest(centroids: list[list[int]]) -> Column:
    """``distance, cluster`` of the nearest centroid to the column ``v``; ties go to the smaller number."""
    def distance(centroid: list[int]) -> Column:
        squares = F.zip_with("v", F.lit(centroid).cast("array<bigint>"), lambda a, b: (a - b) * (a - b))
        return F.aggregate(squares, F.lit(0).cast("bigint"), lambda total, d: total + d)

    return F.array_min(F.array(*[
        F.struct(distance(c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids)
    ]))


def moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid replaced by the floored mean of its vectors; one without vectors stays."""
    size = len(centroids[0])
    sums = vectors.select(nearest(centroids)["cluster"].alias("cluster"), "v").groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(F.get("v", F.lit(i))).alias(f"s{i}") for i in range(size)]
    )
    out = list(centroids)
    for r in sums.collect():  # one row for each centroid at most
        out[r["cluster"]] = [r[f"s{i}"] // r["n"] for i in range(size)]
    return out


def cluster(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, size: int = SIZE, scale: int = SCALE, seed: int = SEED,
) -> DataFrame:
    """The cluster of every usable row of ``vectors(vec_id, embedding)``, with distances and inertia.

    Rows whose vector is NULL, has another number of components than ``size``, or has NULL
    or non-finite ones are left out.  Centroids start as the vectors whose ids have the
    least digests with ``seed``; with fewer vectors than ``clusters`` there are fewer
    clusters.  Repeated rows each count, a NULL id is kept and never starts a centroid
    while others are there, other columns are ignored, and an empty table gives an empty
    result.  Distances are exact while the components stay below about 10 ** 5.
    """
    kept = stored(vectors.select("vec_id", integers("embedding", size, scale).alias("v")).where("v is not null"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    centroids = [r["v"] for r in kept.orderBy(digest.asc_nulls_last(), "v").limit(clusters).select("v").collect()]
    for _ in range(rounds if centroids else 0):
        before, centroids = centroids, moved(kept, centroids)
        if centroids == before:
            break  # all further rounds would repeat this one
    if not centroids:
        centroids = [[0] * size]
    found = stored(kept.select("vec_id", nearest(centroids).alias("near")).select("vec_id", "near.*"))
    inertia = {r["cluster"]: r["d"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    at = F.col("cluster")
    return found.select(
        "vec_id", "cluster", "distance",
        F.get(F.lit([inertia.get(i, 0) for i in range(len(centroids))]).cast("array<bigint>"), at).alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("bigint").alias("inertia"),
        F.get(F.lit(digests), at).alias("centroid_sha256"),
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clusters of the embeddings table."""
    return cluster(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
