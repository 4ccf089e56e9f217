"""Clustering embeddings around centroids, with exact results on any number of machines.

Vectors and centroids are whole numbers, so sums don't depend on the order in which tasks finish. The
nearest centroid is found by Orchard's search: every centroid keeps a list of the others, nearest
first. A vector starts at the centroid that was nearest in the first round and walks its list. When it meets a
closer one it goes on with that one's list; it stops where the list is more than twice as far away as
the vector, because nothing beyond can be closer.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.llm.storage import stored

#: Steps between whole numbers: a component x becomes floor(SCALE * x).
SCALE = 1024
#: Largest component after scaling; larger ones count as this, so that squared distances fit in 64 bits.
MOST = 2**27
#: Vectors whose distances are worked out together.
SLICE = 16_384


class Nearest(NamedTuple):
    """The nearest centroid of every vector, and the squared distance to it."""

    cluster: np.ndarray
    distance: np.ndarray


class Centroids:
    """Centroids (a row each) with their neighbour lists."""

    def __init__(self, places: np.ndarray):
        self.places = places
        self.apart = np.stack([squares(places - place) for place in places])
        self.neighbours = np.argsort(self.apart, axis=1, kind="stable")

    def search(self, vectors: np.ndarray, start: np.ndarray) -> Nearest:
        """Orchard's search for all ``vectors`` side by side; of equally near centroids the first counts."""
        count = len(self.places)
        best, at = start.astype(np.int64), np.zeros(len(vectors), np.int64)
        distance = squares(vectors - self.places[best])
        seen = np.zeros((len(vectors), count), bool)
        seen[np.arange(len(vectors)), best] = True
        active = np.arange(len(vectors))
        while len(active):
            own, met = best[active], self.neighbours[best[active], at[active]]
            # Strictly beyond twice the distance; a centroid at exactly twice may be as near.
            going = self.apart[own, met] <= 4 * distance[active]
            active, met = active[going], met[going]
            at[active] += 1
            new = ~seen[active, met]
            fresh, met = active[new], met[new]
            seen[fresh, met] = True
            found = squares(vectors[fresh] - self.places[met])
            closer = (found < distance[fresh]) | ((found == distance[fresh]) & (met < best[fresh]))
            moved = fresh[closer]
            best[moved], distance[moved], at[moved] = met[closer], found[closer], 0
            active = active[at[active] < count]
        return Nearest(best, distance)


def squares(differences: np.ndarray) -> np.ndarray:
    """Squared lengths of rows."""
    return np.einsum("ij,ij->i", differences, differences)


def whole_vectors(vectors: DataFrame, size: int, column: str = "embedding") -> DataFrame:
    """Rows whose vector has ``size`` components, none null, NaN or infinite, with whole numbers in ``vector``."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.coalesce((F.size(column) == size) & F.forall(column, finite), F.lit(False))
    bounded = lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(MOST)), F.lit(-MOST)).cast("int")
    return vectors.filter(usable).withColumn("vector", F.transform(column, bounded))


def first_centroids(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """The ``count`` vectors whose ids have the smallest hashes; rows without an id come last."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.select(order.alias("order"), "vector").orderBy(F.asc_nulls_last("order"), "vector").limit(count).collect()
    return np.array([r.vector for r in rows], np.int64)


def matrices(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """The vectors of a batch in slices, with the row where each slice starts."""
    for start in range(0, len(batch), SLICE):
        part = batch.column("vector").slice(start, SLICE)
        yield start, pc.list_flatten(part).to_numpy().astype(np.int64).reshape(len(part), -1)


def with_nearest(vectors: DataFrame, centroids: Centroids, keep: str, start: str | None = None) -> DataFrame:
    """Columns ``keep`` with the nearest ``cluster`` and the squared ``distance``; the search begins at the centroid in ``start``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, matrix in matrices(batch):
                own = batch.slice(at, len(matrix))
                begin = own.column(start).to_numpy() if start else np.zeros(len(matrix), np.int64)
                found = centroids.search(matrix, begin)
                columns = [own.column(c) for c in kept]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(found.cluster, pa.int32()), pa.array(found.distance)], names=[*kept, "cluster", "distance"])

    kept = keep.split()
    fields = ", ".join(f"{c} {vectors.schema[c].dataType.simpleString()}" for c in kept)
    return vectors.mapInArrow(search, f"{fields}, cluster int, distance long")


def moved_centroids(vectors: DataFrame, centroids: Centroids) -> np.ndarray:
    """The exact mean of every cluster, rounded down; an empty cluster keeps its centroid."""
    count, size = centroids.places.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count, size + 1), np.int64)  # the last column counts vectors
        for batch in batches:
            for at, matrix in matrices(batch):
                cluster = centroids.search(matrix, batch.column("start").slice(at, len(matrix)).to_numpy()).cluster
                for k in np.unique(cluster):
                    sums[k, :-1] += matrix[cluster == k].sum(axis=0)
                    sums[k, -1] += (cluster == k).sum()
        yield pa.record_batch({"place": np.arange(sums.size), "total": sums.ravel()})

    totals = vectors.mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    sums = np.zeros(count * (size + 1), np.int64)
    for place, total in totals.collect():
        sums[place] = total
    sums = sums.reshape(count, size + 1)
    filled = sums[:, -1] > 0
    places = centroids.places.copy()
    places[filled] = sums[filled, :-1] // sums[filled, -1:]
    return places


def cluster_vectors(vectors: DataFrame, clusters: int, size: int, rounds: int, seed: int = 0) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid`` for every usable vector (column ``embedding``).

    ``distance`` is squared; the inertias add it up over the cluster and over all vectors, and are null where
    that exceeds 64 bits. Vectors of another length, null, or with a component that is null, NaN or infinite
    have no row. Equal vectors fall into the same cluster, and repeated rows count each. With fewer vectors than
    ``clusters`` there are fewer clusters; an empty table gives an empty result. Other columns are ignored.
    """
    whole = whole_vectors(vectors, size).select("vec_id", "vector")
    places = first_centroids(whole, clusters, seed)
    if not len(places):
        return vectors.sparkSession.createDataFrame([], f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>")
    # Written once; every round reads it where it lies and returns sums only.
    prepared = stored(with_nearest(whole, Centroids(places), "vec_id vector").select("vec_id", "vector", F.col("cluster").alias("start")))
    for _ in range(rounds):
        places = moved_centroids(prepared, Centroids(places))
    assigned = stored(with_nearest(prepared, Centroids(places), "vec_id", "start"))
    by_cluster = assigned.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    whole_inertia = by_cluster.agg(F.when(F.count("cluster_inertia") == F.count("*"), F.try_sum("cluster_inertia")).alias("inertia"))
    centroid = vectors.sparkSession.createDataFrame([(k, place.tolist()) for k, place in enumerate(places)], "cluster int, centroid array<long>")
    # A row for each cluster is small enough to broadcast.
    summary = by_cluster.join(centroid, "cluster").crossJoin(whole_inertia)
    return assigned.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
