"""Cluster vectors around centroids in whole numbers, so that every run gives the same clusters.

The plane halfway between two centroids tells which of them is nearer.  Its normal and threshold are
worked out once for each pair of centroids.  A vector then finds its centroid in a knock-out: the winner
so far meets the next centroid, and the sign of one product drops one of them.  A vector on the plane
goes to the centroid with the smaller number.  Sums, thresholds and distances are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.llm.tables import checkpointed, read_corpus

CLUSTERS, ROUNDS, DIMENSIONS, SEED = 40, 5, 64, 2
# Components are multiplied by this and rounded down.
SCALE = 256
# Larger components could give squared distances beyond 64 bits.
MAX_COMPONENT = 1 << 27


class Bisectors:
    """The planes halfway between each two of the ``centroids`` (one in each row)."""

    def __init__(self, centroids: np.ndarray) -> None:
        squares = (centroids**2).sum(axis=1)
        self.centroids = centroids
        # At [j, i]: a product above the threshold means that j is nearer than i.
        self.normals = 2 * (centroids[:, None] - centroids[None])
        self.thresholds = squares[:, None] - squares[None]

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """The number of each vector's nearest centroid."""
        winner = np.zeros(len(vectors), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("nd,nd->n", vectors, self.normals[rival][winner])
            winner[side > self.thresholds[rival][winner]] = rival
        return winner


def whole_vectors(column: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the usable vectors in ``column`` and their components as whole numbers.

    A usable vector has ``dimensions`` components, none of them null or non-finite.
    """
    fitting = np.flatnonzero(pc.fill_null(pc.list_value_length(column), -1).to_numpy() == dimensions)
    flat = column.take(pa.array(fitting)).flatten().to_numpy(zero_copy_only=False)
    values = flat.astype(np.float64).reshape(-1, dimensions)  # a null component is not a number here
    finite = np.isfinite(values).all(axis=1)
    whole = np.floor(values[finite] * SCALE)
    if (np.abs(whole) > MAX_COMPONENT).any():
        raise ValueError(f"a vector has a component beyond {MAX_COMPONENT // SCALE}")
    return fitting[finite], whole.astype(np.int64)


def first_centroids(vectors: DataFrame, clusters: int, dimensions: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes; those without an id come last."""

    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pa.array(whole_vectors(batch.column("vector"), dimensions)[0]))

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    rows = vectors.mapInArrow(usable, vectors.schema).orderBy(order.asc_nulls_last(), "vector").limit(clusters)
    first = pa.array([r.vector for r in rows.collect()], pa.list_(pa.float64()))
    return whole_vectors(first, dimensions)[1]


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the rounded-down mean of its vectors; one without vectors stays."""
    clusters, dimensions = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = Bisectors(centroids)
        sums, counts = np.zeros((clusters, dimensions), np.int64), np.zeros(clusters, np.int64)
        for batch in batches:
            whole = whole_vectors(batch.column("vector"), dimensions)[1]
            nearest = planes.nearest(whole)
            held, first = np.unique(np.sort(nearest), return_index=True)
            if len(held):
                sums[held] += np.add.reduceat(whole[np.argsort(nearest, kind="stable")], first)
            counts += np.bincount(nearest, minlength=clusters)
        yield pa.RecordBatch.from_pydict(
            {
                "cluster": np.repeat(np.arange(clusters), dimensions),
                "place": np.tile(np.arange(dimensions), clusters),
                "total": sums.ravel(),
                "n": np.repeat(counts, dimensions),
            }
        )

    parts = vectors.mapInArrow(add_up, "cluster long, place long, total long, n long")
    moved = centroids.copy()
    # One row for each component of each centroid.
    for row in parts.groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        if row.n:
            moved[row.cluster, row.place] = row.total // row.n
    return moved


def with_nearest(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``id``, ``cluster`` and squared ``distance`` of every usable vector."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = Bisectors(centroids)
        for batch in batches:
            places, whole = whole_vectors(batch.column("vector"), centroids.shape[1])
            nearest = planes.nearest(whole)
            distance = ((whole - centroids[nearest]) ** 2).sum(axis=1)
            ids = batch.column("id").take(pa.array(places))
            yield pa.RecordBatch.from_arrays([ids, pa.array(nearest, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    return vectors.mapInArrow(assign, "id long, cluster int, distance long")


def cluster_vectors(
    table: DataFrame,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    dimensions: int = DIMENSIONS,
    seed: int = SEED,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Per vector: ``vec_id``, ``cluster``, squared ``distance`` to its centroid, ``cluster_inertia`` and
    ``inertia`` (distances added up over the cluster and over all) and the centroid's ``centroid_sha256``.

    Vectors that are null, of another length, or hold a null or non-finite component are left out.
    With fewer vectors than ``clusters``, each starts a centroid; equal ones leave the later of them
    empty.  Repeated rows count each.  An empty table gives an empty result.  Every pair of centroids has
    its plane in memory, so ``clusters`` should stay in the hundreds.
    """
    vectors = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    centroids = first_centroids(vectors, clusters, dimensions, seed)
    if not len(centroids):
        centroids = np.zeros((1, dimensions), np.int64)
    for _ in range(rounds):
        centroids = moved_centroids(vectors, centroids)

    assigned = checkpointed(with_nearest(vectors, centroids))
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = [(c, n, sum(inertia.values()), digests[c]) for c, n in inertia.items()]
    described = table.sparkSession.createDataFrame(
        facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    )
    return assigned.join(F.broadcast(described), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding with its cluster."""
    return cluster_vectors(read_corpus(spark, data_dir, "embeddings"))
