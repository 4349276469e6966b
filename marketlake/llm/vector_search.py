"""Approximate nearest neighbours by robust-pruned graphs.

Vectors are dealt into shards of bounded size, and each shard gets a directed
graph. Greedy searches from fixed entry nodes propose a node's neighbours;
relaxed distance pruning then keeps an edge only if no kept neighbour is much
closer to its target, which leaves near edges and a few long ones. Beam search
asks every shard for a query's nearest vectors, and the exact cosines of what
the shards return decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.corpus import table
from marketlake.session import work_root

SHARD_VECTORS = 3000
QUERY_BLOCK = 4000
NEIGHBOURS, BEAM, STEPS_AT_ONCE = 24, 48, 4
RELAXED = 1.2
ENTRIES = 24
FOUND = "query_id long, vec_id long, score double"


def beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, entries: np.ndarray, width: int = BEAM
) -> tuple[np.ndarray, np.ndarray]:
    """The beam of each query, `width` nodes at least, when nothing in it is left to expand: nodes and distances."""
    count, none = len(queries), len(points)
    padded = np.vstack([points, np.full((1, points.shape[1]), 1e3, points.dtype)])
    beam = np.full((count, max(width, len(entries))), none)
    beam[:, : len(entries)] = entries
    away = 2 - 2 * np.einsum("qd,qnd->qn", queries, padded[beam])
    away[beam == none] = np.inf
    expanded = beam == none
    lines = np.arange(count)[:, None]
    links = np.vstack([edges, np.full((1, edges.shape[1]), none)])
    live = np.arange(count)
    while len(live):
        some, rows = lines[: len(live)], live[:, None]
        order = np.argsort(np.where(expanded[live], np.inf, away[live]), axis=1)[:, :STEPS_AT_ONCE]
        nodes = np.where(expanded[rows, order], none, beam[rows, order])
        expanded[rows, order] = True
        new = links[nodes].reshape(len(live), -1)
        distance = 2 - 2 * np.einsum("qd,qnd->qn", queries[live], padded[new])
        distance[new == none] = np.inf
        every = np.hstack([beam[live], new])
        far = np.hstack([away[live], distance])
        done = np.hstack([expanded[live], new == none])
        by_node = np.argsort(every, axis=1, kind="stable")  # the beam's own entry stays first
        repeated = np.zeros(every.shape, bool)
        sorted_nodes = every[some, by_node]
        repeated[some, by_node[:, 1:]] = sorted_nodes[:, 1:] == sorted_nodes[:, :-1]
        far[repeated] = np.inf
        done |= repeated
        best = np.argsort(far, axis=1, kind="stable")[:, : beam.shape[1]]
        beam[live], away[live], expanded[live] = every[some, best], far[some, best], done[some, best]
        expanded[live] |= np.isinf(away[live])
        live = live[~expanded[live].all(axis=1)]
    beam[np.isinf(away)] = none
    return beam, away


def prune(points: np.ndarray, nodes: np.ndarray, proposed: np.ndarray, relaxed: float) -> np.ndarray:
    """Diverse neighbours of each node among those proposed (len(points) is none)."""
    none = len(points)
    padded = np.vstack([points, np.zeros((1, points.shape[1]), points.dtype)])
    kept = np.full((len(nodes), NEIGHBOURS), none)
    for part in np.array_split(np.arange(len(nodes)), len(nodes) // 400 + 1):
        own, options = nodes[part], np.sort(proposed[part], axis=1)
        options[:, 1:][options[:, 1:] == options[:, :-1]] = none
        vectors = padded[options]
        away = 2 - 2 * np.einsum("qd,qnd->qn", points[own], vectors)
        away[(options == none) | (options == own[:, None])] = np.inf
        left, lines = away.copy(), np.arange(len(part))
        for place in range(NEIGHBOURS):
            best = left.argmin(axis=1)
            real = np.isfinite(left[lines, best])
            if not real.any():
                break
            kept[part[real], place] = options[lines, best][real]
            between = 2 - 2 * np.einsum("qd,qnd->qn", vectors[lines, best], vectors)
            left[relaxed * between <= away] = np.inf
            left[lines, best] = np.inf
    return kept


def build_graph(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges and entry nodes of a graph over unit vectors."""
    count = len(points)
    pick = np.random.default_rng(count)
    entries = pick.permutation(count)[:ENTRIES]
    edges = pick.integers(0, count, (count, NEIGHBOURS))
    nodes = np.arange(count)
    for relaxed in (1.0, RELAXED):
        for part in np.array_split(pick.permutation(nodes), count // 1000 + 1):
            beam, _ = beam_search(points, edges, points[part], entries)
            edges[part] = prune(points, part, np.hstack([beam, edges[part]]), relaxed)
            # Edges lead back as well: the targets choose anew among old and new neighbours.
            source, target = np.repeat(part, NEIGHBOURS), edges[part].ravel()
            source, target = source[target < count], target[target < count]
            order = np.argsort(target, kind="stable")
            source, target = source[order], target[order]
            touched, first, uses = np.unique(target, return_index=True, return_counts=True)
            back = np.full((len(touched), int(uses.max(initial=0))), count)
            back[np.repeat(np.arange(len(touched)), uses), np.arange(len(target)) - np.repeat(first, uses)] = source
            for some in np.array_split(np.arange(len(touched)), len(touched) // 200 + 1):
                width = int(uses[some].max(initial=0))
                edges[touched[some]] = prune(points, touched[some], np.hstack([edges[touched[some]], back[some, :width]]), relaxed)
    return edges, entries


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares in range
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector has a direction: not null, not zero, all components finite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where("vec_id is not null").where(finite & F.exists("embedding", lambda x: x != 0))


def build_shards(vectors: DataFrame, most_equal: int, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """Graphs over all vectors, a row per distinct vector: `shard`, `ids`, `embedding`, `edges`, `entry`.

    Of equal vectors the `most_equal` smallest ids are kept; no search for
    fewer results can return another one.
    """
    order = Window.partitionBy("embedding").orderBy("vec_id")
    rows = vectors.select("vec_id", "embedding").withColumn("n", F.dense_rank().over(order)).where(F.col("n") <= most_equal)
    nodes = rows.groupBy("embedding").agg(F.array_sort(F.collect_set("vec_id")).alias("ids")).checkpoint()
    shards = max(1, -(-nodes.count() // shard_vectors))
    shard = F.pmod(F.xxhash64("ids"), F.lit(shards)) + F.size("embedding") * F.lit(shards)
    schema = f"shard long, ids array<long>, embedding {dict(nodes.dtypes)['embedding']}, edges array<int>, entry boolean"

    def build(rows: pa.Table) -> pa.Table:
        edges, entries = build_graph(_unit(_matrix(rows.column("embedding"))).astype(np.float32))
        entry = np.zeros(len(edges), bool)
        entry[entries] = True
        number = rows.column("embedding").type.value_type
        # A node's number is its place here; the search restores this order.
        return pa.table({
            "shard": rows.column("shard"),
            "ids": rows.column("ids").cast(pa.list_(pa.int64())),
            "embedding": rows.column("embedding").cast(pa.list_(number)),
            "edges": pa.array(list(edges.astype(np.int32)), pa.list_(pa.int32())),
            "entry": pa.array(entry),
            "node": pa.array(range(len(edges)), pa.int32()),
        })

    return nodes.select(shard.alias("shard"), "ids", "embedding").groupBy("shard").applyInArrow(build, schema + ", node int").checkpoint()


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The `k` nearest vectors found for each query: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding. Score is the cosine in double
    precision; ties go to the smaller id. A query does not find its own id.
    Vectors that are null, zero, or hold null or non-finite components take no
    part, and only vectors of one length are compared.
    """
    work_root(vectors.sparkSession)
    graphs = build_shards(usable(vectors), k + 1)
    asked = usable(queries).select("vec_id", "embedding").distinct().checkpoint()
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    shards = graphs.select("shard", F.size("embedding").alias("length")).distinct()
    dealt = asked.select("vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))
    dealt = dealt.join(shards, F.size("embedding") == F.col("length")).select("shard", "block", "vec_id", "embedding")
    spread = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(nodes: pa.Table, queries: pa.Table) -> pa.Table:
        if not nodes.num_rows or not queries.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        nodes = nodes.sort_by("node")
        points, wanted = _unit(_matrix(nodes.column("embedding"))), _unit(_matrix(queries.column("embedding")))
        small, edges = points.astype(np.float32), _matrix(nodes.column("edges"))
        entries = np.flatnonzero(nodes.column("entry").to_numpy())
        ids, own = nodes.column("ids").to_pylist(), queries.column("vec_id").to_pylist()
        out: list[tuple[int, int, float]] = []
        for part in np.array_split(np.arange(len(own)), len(own) // 500 + 1):
            beam, _ = beam_search(small, edges, wanted[part].astype(np.float32), entries, max(BEAM, 2 * k))
            for row, found in zip(part.tolist(), beam, strict=True):
                found = found[found < len(points)]
                scores = (points[found] * wanted[row]).sum(axis=1)
                some = sorted((-s, i) for s, node in zip(scores.tolist(), found.tolist(), strict=True) for i in ids[node] if i != own[row])
                out += [(own[row], i, -s) for s, i in some[:k]]
        columns = list(zip(*out, strict=True)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    dealt = dealt.toDF(*dealt.columns)  # new columns tell the two sides apart
    found = spread.groupBy("shard", "block").cogroup(dealt.groupBy("shard", "block")).applyInArrow(search, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
