"""Clusters of vectors around centroids, exact to the last digit, by Shallot search.

Vectors and centroids are rows of integers, so distances are exact and ties go
to the smaller centroid number. Every vector carries an upper bound on the way
to its centroid, a lower bound on the way to any other, and the number of the
centroid that was second-nearest when it last searched. Bounds are widened by
how far the centroids moved; a vector whose bounds still hold keeps its cluster
unseen. Any other vector starts from the closer one of its two remembered
centroids and walks along that centroid's neighbours, nearest first. Only
neighbours in a ball around the start can matter, and the ball shrinks with
every closer centroid found. What lies in the ball is compared in integers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.corpus import table
from marketlake.session import scratch_folder

COMPONENTS, CENTROIDS, ROUNDS, SCALE, SEED = 64, 16, 3, 64, 1
LARGEST = 2**27  # squared distances of integers below this fit 64 bits
NONE = np.iinfo(np.int64).max
SLACK = 1e-6  # far above the rounding of bounds, which are kept as doubles


def squared(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of each point to the centre beside it."""
    apart = points - centres
    return np.einsum("ij,ij->i", apart, apart)


def root(squares: np.ndarray) -> np.ndarray:
    return np.where(squares == NONE, np.inf, np.sqrt(squares.astype(float)))


def search(points: np.ndarray, first: np.ndarray, second: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, ...]:
    """Nearest and second-nearest centroid of each point, and both squared distances.

    `first` and `second` are remembered centroids to start from; second may be -1.
    """
    between = np.stack([squared(centres, c[None]) for c in centres])
    neighbours, apart = np.argsort(between, axis=1, kind="stable"), np.sqrt(between.astype(float))
    best, rest = first.copy(), second.copy()
    to_best = squared(points, centres[first])
    to_rest = np.where(second < 0, NONE, squared(points, centres[second]))
    closer = (to_rest < to_best) | ((to_rest == to_best) & (second < first) & (second >= 0))
    best[closer], rest[closer] = second[closer], first[closer]
    to_best[closer], to_rest[closer] = to_rest[closer], to_best[closer]
    start, radius = best.copy(), root(to_best)
    live = np.arange(len(points))
    for step in range(len(centres)):
        found = neighbours[start[live], step]
        # Whatever is closer than the second-nearest lies in this ball around the start.
        inside = apart[start[live], found] <= (radius[live] + root(to_rest[live])) * (1 + SLACK)
        live, found = live[inside], found[inside]
        new = (found != first[live]) & (found != second[live])
        some, found = live[new], found[new]
        away = squared(points[some], centres[found])
        nearest = (away < to_best[some]) | ((away == to_best[some]) & (found < best[some]))
        nearer = ~nearest & ((away < to_rest[some]) | ((away == to_rest[some]) & (found < rest[some])))
        won = some[nearest]
        rest[won], to_rest[won] = best[won], to_best[won]
        best[won], to_best[won] = found[nearest], away[nearest]
        rest[some[nearer]], to_rest[some[nearer]] = found[nearer], away[nearer]
    return best, rest, to_best, to_rest


def assign(centres: np.ndarray, moved: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that brings clusters and bounds up to date after centroids have `moved`."""
    between = root(np.stack([squared(centres, c[None]) for c in centres]))
    np.fill_diagonal(between, np.inf)
    half = between.min(axis=1) / 2  # closer to its centroid than this, a vector has no nearer one
    others = np.array([np.delete(moved, c).max(initial=0) for c in range(len(centres))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("numbers")
            points = lists.flatten().to_numpy().reshape(len(lists), -1).astype(np.int64)
            first, second, near, far = (batch.column(c).to_numpy().copy() for c in ("cluster", "second", "near", "far"))
            near += moved[first]
            far -= others[first]
            unsure = np.flatnonzero(near + SLACK * (1 + near) >= np.maximum(far, half[first]))
            near[unsure] = root(squared(points[unsure], centres[first[unsure]]))
            unsure = unsure[near[unsure] * (1 + SLACK) + SLACK >= np.maximum(far, half[first])[unsure]]
            if len(unsure):
                best, rest, to_best, to_rest = search(points[unsure], first[unsure], second[unsure], centres)
                first[unsure], second[unsure], near[unsure], far[unsure] = best, rest, root(to_best), root(to_rest)
            distance = squared(points, centres[first])
            columns = [batch.column("id"), lists, *map(pa.array, (first, second, near, far, distance))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "numbers", "cluster", "second", "near", "far", "distance"])

    return run


def cluster_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    components: int = COMPONENTS,
    centroids: int = CENTROIDS,
    rounds: int = ROUNDS,
    scale: int = SCALE,
    seed: int = SEED,
) -> DataFrame:
    """One row per vector: id, `cluster`, `distance`, `cluster_inertia`, `inertia`, `centroid`.

    A component x counts as the integer floor(scale * x). The first centroids
    are the vectors whose ids have the smallest hashes; each round moves every
    centroid to the floor of its vectors' mean, and one that lost all vectors
    stays. `distance` is squared, inertias are sums of distances.

    Vectors of another length, and those that are null or hold a null,
    non-finite or huge component (scaled, 2**27 or more), are left out.
    Repeated rows stay repeated. A null id never starts a centroid. With fewer
    vectors than centroids, there are fewer clusters. Other columns are ignored.
    """
    spark = vectors.sparkSession
    folder = scratch_folder(spark, "clusters")
    usable = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * scale < LARGEST))
    numbers = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    kept = vectors.where((F.size(vector_column) == components) & usable).select(F.col(id_column).alias("id"), numbers.alias("numbers"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    chosen = kept.where("id is not null").orderBy(order, "numbers").limit(centroids).collect()
    kind = dict(kept.dtypes)["id"]
    if not chosen:
        none = f"{id_column} {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
        return spark.createDataFrame([], none)

    centres = np.array([row.numbers for row in chosen], np.int64)
    moved = np.zeros(len(centres))
    state = kept.select("*", F.expr("0 as cluster"), F.expr("-1 as second"), F.expr("double('inf') as near"), F.expr("0d as far"))
    schema = f"id {kind}, numbers array<int>, cluster int, second int, near double, far double, distance long"
    for number in range(rounds + 1):
        state = state.mapInArrow(assign(centres, moved), schema)
        state = state.drop("distance") if number < rounds else state.select("id", "cluster", "distance")
        state.write.parquet(f"{folder}/{number}")
        state = spark.read.parquet(f"{folder}/{number}")
        if number < rounds:
            sums = [F.sum(F.get("numbers", F.lit(i))) for i in range(components)]
            before = centres.copy()
            for cluster, count, *total in state.groupBy("cluster").agg(F.count("*"), *sums).collect():
                centres[cluster] = [s // count for s in total]
            moved = root(squared(before, centres))

    inertias = dict(state.groupBy("cluster").agg(F.sum("distance")).collect())
    rows = [(c, n, sum(inertias.values()), centres[c].tolist()) for c, n in inertias.items()]
    # One row per centroid, whatever the number of vectors.
    final = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return state.withColumnRenamed("id", id_column).join(F.broadcast(final), "cluster").select(
        id_column, "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, with a digest of its final centroid."""
    found = cluster_vectors(table(spark, folder, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")
