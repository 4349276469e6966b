"""Exact Jaccard join of documents by an R-tree over counts of hashed shingles.

A document is the set of its five-word shingles. Hashing deals the shingles
into groups, and the sizes of the groups are a point. Two sets share at most
the sum of the smaller coordinates of their points, and a set shares at most as
much with any set below a node of the tree as with the node's largest
coordinates. Only pairs that pass this bound are compared, shingle by shingle.

In so many dimensions a tree over all points would rule out little, so sets
first meet in buckets. Under one order of all shingles, rare ones first, similar
sets share one of their first shingles; how many are needed follows from the
set's size. Where no set of a bucket has a size between, smaller and larger sets
are buckets of their own. At first only the smallest set of a bucket asks, which
links the bulk of any group of copies with little work. In crowded buckets every
set then asks for the nearest one that it is not linked with. At last every set
asks for all sets that it is still not linked with. No similar pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.corpus import table, text_slices
from marketlake.llm.near_duplicates import components, join_parts, shingles
from marketlake.llm.words import mix
from marketlake.operators.joins import broadcast_if_small
from marketlake.session import work_root

PERCENT = 80
COUNTERS = 1 << 18  # documents are counted per hashed shingle, to tell common ones from rare ones
PARTIAL_SUMS = 16
SMALLEST_POINT = 16  # coordinates; larger sets have one for every one or two shingles
FANOUT = 16
CROWD = 64  # sets of a bucket in which similar pairs may be far more than it takes to link them
CELL_SETS = 5000  # a bucket with more sets is searched in parts, each part with every other
RUN_SETS, ASKING_AT_ONCE, PAIRS_AT_ONCE = 20000, 500, 1 << 15
PAIRS = "a long, b long"


class Sets(NamedTuple):
    """Sets of one task, sorted by bucket and size."""

    points: np.ndarray
    cells: np.ndarray  # numbers of their buckets
    sizes: np.ndarray
    roots: np.ndarray  # what they are linked with
    rows: np.ndarray


def sets_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number and hash of all distinct shingles, where each text starts, and a hash of each set."""
    text, hashes, _ = shingles(pc.ascii_lower(texts))
    edges = np.searchsorted(text, np.arange(len(texts) + 1))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes), out=sums[1:])
    return text, hashes, edges, mix(sums[edges[1:]] - sums[edges[:-1]] + np.diff(edges).astype(np.uint64)).view(np.int64)


def shingle_counts(docs: DataFrame) -> np.ndarray:
    """In how many documents the shingles of each counter occur, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for part in text_slices(batches, "text"):
            hashes = sets_of(part.column("text"))[1]
            total += np.bincount((hashes % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        yield pa.RecordBatch.from_pydict({"counts": [total.tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for counts in batch.column("counts"):
                total += np.frombuffer(counts.as_buffer(), np.int64)
        yield pa.RecordBatch.from_pydict({"counts": [total.tobytes()]})

    sums = docs.select("text").mapInArrow(count, "counts binary").repartition(PARTIAL_SUMS).mapInArrow(add, "counts binary")
    return sum((np.frombuffer(row.counts, np.int64) for row in sums.toLocalIterator()), np.zeros(COUNTERS, np.int64))


def points_of(text: np.ndarray, hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The point of each set: a byte per group, 16 groups or a higher power of two."""
    groups = np.maximum(SMALLEST_POINT, 2 ** np.ceil(np.log2(np.maximum(sizes, 1) / 2))).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(groups)])
    place = offsets[text] + ((hashes >> np.uint64(24)).astype(np.int64) & (groups[text] - 1))
    counts = np.minimum(np.bincount(place, minlength=offsets[-1]), 255).astype(np.uint8)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(counts)])


def profiles(docs: DataFrame, percent: int) -> DataFrame:
    """`id`, `node` (a hash of the set), `n` shingles, the `keys` of its buckets and its `point`."""
    counts = np.minimum(shingle_counts(docs), 2**31 - 1).astype(np.int32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            text, hashes, edges, node = sets_of(part.column("text"))
            sizes = np.diff(edges)
            # Of n shingles, a similar set has n * percent / 100 at least, so it has one of the first that remain.
            wanted = sizes - -(-sizes * percent // 100) + (sizes > 0)
            common = counts[(hashes % np.uint64(COUNTERS)).astype(np.int64)]
            order = np.argsort(text << 32 | common, kind="stable")  # equally common ones stay in order of their hashes
            first = np.arange(len(text)) - edges[text] < wanted[text]
            keys = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(wanted)]).astype(np.int32)), pa.array(hashes[order][first].view(np.int64))
            )
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(node, mask=sizes == 0), pa.array(sizes.astype(np.int32)), keys, points_of(text, hashes, sizes)],
                names=["id", "node", "n", "keys", "point"],
            )

    return docs.mapInArrow(run, f"id {dict(docs.dtypes)['id']}, node long, n int, keys array<long>, point binary")


def search_tree(sets: Sets, asking: Sets, percent: int, nearest: bool = False) -> list[np.ndarray]:
    """Rows (that asks, found) of all pairs in one bucket that may be similar and have different roots.

    Runs of sets are the leaves of the tree, runs of leaves the nodes above.
    With `nearest`, a set that asks has one pair only: the one that may be most similar.
    """
    points, cells, sizes, roots, _ = sets
    levels = [(points, cells, cells, sizes, sizes, roots, roots)]
    while len(levels[-1][0]) > FANOUT:
        starts = np.arange(0, len(levels[-1][0]), FANOUT)
        bounds = (np.maximum, np.minimum, np.maximum, np.minimum, np.maximum, np.minimum, np.maximum)
        levels.append(tuple(f.reduceat(column, starts) for f, column in zip(bounds, levels[-1], strict=True)))
    found = []
    for start in range(0, len(asking.rows), ASKING_AT_ONCE):
        own = Sets(*(column[start : start + ASKING_AT_ONCE] for column in asking))
        at = np.arange(len(levels[-1][0]))
        asks, at = np.repeat(np.arange(len(own.rows)), len(at)), np.tile(at, len(own.rows))
        for depth in reversed(range(len(levels))):
            tops, low_cell, high_cell, low_size, high_size, low_root, high_root = levels[depth]
            cell, size, root = own.cells[asks], own.sizes[asks], own.roots[asks]
            fits = (low_cell[at] <= cell) & (cell <= high_cell[at]) & ((low_root[at] != root) | (high_root[at] != root))
            fits &= (high_size[at] * 100 >= size * percent) & (low_size[at] * percent <= size * 100)
            asks, at = asks[fits], at[fits]
            # Sets of sizes m and n have the wanted similarity if they share (m + n) * percent / (100 + percent).
            both = own.sizes[asks] + np.maximum(low_size[at], own.sizes[asks] * percent // 100)
            near, score = np.zeros(len(asks), bool), np.zeros(len(asks))
            for i in range(0, len(asks), PAIRS_AT_ONCE):
                some = slice(i, i + PAIRS_AT_ONCE)
                most = np.minimum(own.points[asks[some]], tops[at[some]]).sum(axis=1, dtype=np.int64)
                near[some] = most * (100 + percent) >= both[some] * percent
                score[some] = most / both[some]
            asks, at, score = asks[near], at[near], score[near]
            if depth:
                asks, at = np.repeat(asks, FANOUT), (at[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                inside = at < len(levels[depth - 1][0])
                asks, at = asks[inside], at[inside]
        if nearest:
            order = np.lexsort((-score, asks))
            best = order[np.unique(asks[order], return_index=True)[1]]
            asks, at = asks[best], at[best]
        found.append(np.stack([own.rows[asks], sets.rows[at]]))
    return found


def meet_first(pairs: np.ndarray, bucket: np.ndarray, buckets: pa.ListArray) -> np.ndarray:
    """Which pairs of rows have no common bucket before the one that they were found in."""
    names, codes = np.unique(buckets.flatten().to_numpy(), return_inverse=True)
    starts, lengths = buckets.offsets.to_numpy(), buckets.value_lengths().to_numpy().astype(np.int64)
    number = np.arange(pairs.shape[1], dtype=np.int64)
    sides = []
    for row in pairs:
        pair = np.repeat(number, lengths[row])
        place = np.arange(len(pair)) - np.repeat(np.cumsum(lengths[row]) - lengths[row], lengths[row])
        sides.append(pair << 32 | codes[np.repeat(starts[row] - starts[0], lengths[row]) + place])
    common = np.intersect1d(*sides, assume_unique=True)
    first = common[np.searchsorted(common, number << 32)] & 0xFFFFFFFF
    return names[first] == bucket[pairs[0]]


def search_run(rows: pa.Table, percent: int, nearest: bool) -> pa.RecordBatch:
    """Pairs `a` < `b` that may be similar, from whole buckets."""
    place = np.stack([rows.column(c).to_numpy() for c in ("bucket", "x", "y")])
    cells = np.concatenate([[0], np.cumsum((place[:, 1:] != place[:, :-1]).any(axis=0))])
    sizes, roots, nodes, asks = (rows.column(c).to_numpy() for c in ("n", "root", "node", "asks"))
    points = rows.column("point").combine_chunks()
    widths = pc.binary_length(points).to_numpy()
    order = np.lexsort((sizes, cells))
    by_width = {}
    for width in np.unique(widths).tolist():
        some = order[widths[order] == width]
        counts = np.frombuffer(b"".join(points.take(pa.array(some)).to_pylist()), np.uint8).reshape(-1, width)
        by_width[width] = Sets(counts, cells[some], sizes[some].astype(np.int64), roots[some], some), asks[some]
    found = [np.zeros((2, 0), np.int64)]
    for width, (sets, _) in by_width.items():
        for other, (asking, marked) in by_width.items():
            least = min(width, other)
            if max(width, other) <= 2 * least:  # similar sets have similar sizes; the finer points are folded
                a, b = (s._replace(points=s.points.reshape(len(s.points), -1, least).sum(axis=1, dtype=np.uint16)) for s in (sets, asking))
                found += search_tree(a, Sets(*(column[marked] for column in b)), percent, nearest)
    pairs = np.concatenate(found, axis=1)
    if pairs.size and rows.column("buckets").null_count == 0:
        steps = [pairs[:, i : i + PAIRS_AT_ONCE] for i in range(0, pairs.shape[1], PAIRS_AT_ONCE)]
        pairs = np.concatenate([p[:, meet_first(p, place[0], rows.column("buckets").combine_chunks())] for p in steps], axis=1)
    pairs = np.unique(np.sort(nodes[pairs], axis=0), axis=1)
    return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])


def search(members: DataFrame, nodes: DataFrame, percent: int, nearest: bool = False) -> DataFrame:
    """Pairs that the trees find among `members` (bucket, x, y, node, root, asks, buckets).

    Where `buckets` lists the buckets of a set, a pair is told only in the first that both are in.
    With `nearest`, each set that asks has a few pairs at most, the likeliest.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= RUN_SETS:
                rows = pa.Table.from_batches(held)
                place = np.stack([rows.column(c).to_numpy() for c in ("bucket", "x", "y")])
                ends = np.flatnonzero((place[:, 1:] != place[:, :-1]).any(axis=0))
                if len(ends):  # the last bucket may go on in the next batch
                    yield search_run(rows.slice(0, ends[-1] + 1), percent, nearest)
                    held = rows.slice(ends[-1] + 1).to_batches()
        if held:
            yield search_run(pa.Table.from_batches(held), percent, nearest)

    rows = members.join(nodes, "node").withColumn("buckets", F.filter("buckets", lambda b: b <= F.col("bucket")))
    rows = rows.repartition("bucket", "x", "y").sortWithinPartitions("bucket", "x", "y")
    return rows.mapInArrow(run, PAIRS).distinct()


def parts(members: DataFrame) -> DataFrame:
    """Members with the number of `parts` that their bucket is searched in, and their `own` part."""
    count = members.groupBy("bucket").agg(F.count("*").alias("sets")).where("sets > 1")
    count = count.select("bucket", F.ceil(F.col("sets") / CELL_SETS).cast("int").alias("parts"))
    return members.join(count, "bucket").withColumn("own", F.pmod(F.xxhash64("node"), "parts").cast("int"))


def fitting(size: str, other: str, percent: int) -> Column:
    """Whether sets of these sizes can have the wanted similarity."""
    return F.least(size, other).cast("long") * 100 >= F.greatest(size, other).cast("long") * percent


def shared_buckets(profile: DataFrame, percent: int) -> DataFrame:
    """`bucket`, `node`, `n` and the `smallest` node of the bucket with its size, where different sets meet.

    Sets too different in size to be similar, with none between them, are in different buckets.
    """
    keys = profile.where("node is not null").select("node", "n", F.explode("keys").alias("key"))
    by_size = Window.partitionBy("key").orderBy("n")
    whole = by_size.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    met = keys.select("*", F.min("node").over(whole).alias("low"), F.max("node").over(whole).alias("high"), F.lag("n").over(by_size).alias("before"))
    gap = F.when(fitting("before", "n", percent), 0).otherwise(1)
    runs = met.where("low <> high").withColumn("run", F.sum(gap).over(by_size.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    run = Window.partitionBy("key", "run")
    runs = runs.select("*", F.min(F.struct("node", "n")).over(run).alias("smallest"), F.max("node").over(run).alias("other"))
    return runs.where("smallest.node <> other").select(F.xxhash64("key", "run").alias("bucket"), "node", "n", "smallest")


def still_open(members: DataFrame, roots: DataFrame) -> DataFrame:
    """`bucket`, `node`, `root` and the number of `sets` where a bucket has different roots.

    Buckets with the same sets are one.
    """
    rooted = members.select("bucket", "node").distinct().join(roots, "node", "left")
    rooted = rooted.select("bucket", "node", F.coalesce("root", "node").alias("root")).checkpoint()
    content = rooted.groupBy("bucket").agg(
        F.count("*").alias("sets"), F.bit_xor(F.xxhash64("node")).alias("content"), F.min("root").alias("low"), F.max("root").alias("high")
    )
    content = content.where("sets > 2 and low <> high").groupBy("sets", "content", "low", "high").agg(F.min("bucket").alias("bucket"))
    return rooted.join(content.select("bucket", "sets"), "bucket").checkpoint()


def all_ask(members: DataFrame) -> DataFrame:
    """Members for a search in which every set of a bucket asks, part against part."""
    met = parts(members.select("bucket", "node", "root")).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return met.select("bucket", F.least("own", "with").alias("x"), F.greatest("own", "with").alias("y"), "node", "root", F.lit(True).alias("asks"))


def similar(pairs: DataFrame, docs: DataFrame, profile: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets have the wanted similarity, by comparing all shingles."""
    asked = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    ids = profile.join(asked, "node", "left_semi").groupBy("node").agg(F.struct(F.min("id")).alias("key")).select("key").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            _, hashes, edges, node = sets_of(part.column("text"))
            sets = pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(node), sets], names=["node", "shingles"])

    texts = docs.withColumn("key", F.struct("id")).join(broadcast_if_small(ids.checkpoint()), "key", "left_semi")
    sets = texts.select("text").mapInArrow(run, "node long, shingles array<long>").groupBy("node").agg(F.first("shingles").alias("shingles"))
    both = pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
    shared: Column = F.size(F.array_intersect("of_a", "of_b"))
    sizes = both.select("a", "b", shared.alias("n"), (F.size("of_a") + F.size("of_b")).alias("both"))
    return sizes.where(F.col("n") * (100 + percent) >= F.col("both") * percent).select("a", "b")


def linked_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = PERCENT
) -> DataFrame:
    """One row per document: its id, `n_shingles` and `component_id`.

    Letters A to Z count as a to z. Two documents are linked if the Jaccard
    similarity of their sets of five-word shingles is `percent` or more; a text
    of one to four words is one shingle. `component_id` is the smallest id that
    links lead to. Null, empty and wordless texts have no shingles and are linked
    with nothing. Null ids come after all others. Repeated rows give repeated
    rows, an empty table gives an empty result, other columns are ignored.
    """
    work_root(docs.sparkSession)  # sets the checkpoint folder where none is set
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    profile = profiles(docs, percent).checkpoint()
    nodes = profile.where("node is not null").groupBy("node").agg(F.first("n").alias("n"), F.first("point").alias("point"))

    members = shared_buckets(profile, percent).checkpoint()
    unlisted = F.lit(None).cast("array<long>").alias("buckets")

    # Every bucket's smallest set asks; buckets with the same smallest set are one.
    met = members.where(fitting("n", "smallest.n", percent)).select(F.col("smallest.node").alias("bucket"), "node").distinct()
    place = F.when(F.col("node") == F.col("bucket"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("own"))
    first = parts(met).select("bucket", F.explode(place).alias("x"), F.lit(0).alias("y"), "node", F.col("node").alias("root"), F.expr("node = bucket").alias("asks"), unlisted)
    links = similar(search(first, nodes, percent).checkpoint(), docs, profile, percent).checkpoint()
    roots = components(links)

    # In a large group of near copies, one link for each set saves comparing nearly all with all.
    rest = still_open(members, roots)
    crowded = rest.where(F.col("sets") > CROWD)
    if not crowded.isEmpty():
        nearest = search(all_ask(crowded).select("*", unlisted), nodes, percent, nearest=True).checkpoint()
        roots = join_parts(roots, similar(nearest, docs, profile, percent).checkpoint())
        rest = still_open(rest, roots)

    # Where a bucket still has different roots, every set asks for all others.
    listed = rest.groupBy("node").agg(F.collect_set("bucket").alias("buckets"))
    more = similar(search(all_ask(rest), nodes.join(listed, "node"), percent).checkpoint(), docs, profile, percent).checkpoint()
    roots = join_parts(roots, more)

    rows = profile.select("id", "node", "n").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")).checkpoint()
    smallest = rows.where("root is not null").groupBy("root").agg(F.min("id").alias("component_id"))
    component = F.when(F.col("root").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return rows.join(smallest, "root", "left").select(
        F.col("id").alias(id_column), F.col("n").cast("long").alias("n_shingles"), component.alias("component_id")
    )


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """What every document is linked with by similar texts."""
    return linked_documents(table(spark, folder, "documents"))
