"""Near-duplicate documents by ProbMinHash sketches of weighted word shingles.

A shingle is five consecutive words, its weight is how often it occurs in the
document. Each shingle starts a Poisson process whose rate is its weight;
every arrival falls on one of the sketch's slots, and a slot keeps the shingle
that arrives first. Two sketches agree in a slot with the probability Jaccard
similarity of their documents. Arrivals later than the last slot's first one
cannot matter, so most shingles of a long text stop before their first.

Documents are duplicates by their shingle sets, however often a line repeats.
A text that repeats shingles therefore has a second sketch in which all weights
are 1; its slots agree with the plain Jaccard similarity of the sets. For other
texts both sketches are the same.

Documents with the same shingles are one node from the start. Sketch bands
bring similar nodes into buckets; each bucket compares its nodes with its
smallest one, so a large group of copies costs a few comparisons per document.
Where centres leave nodes apart that buckets connect, those nodes are compared
with all others so connected, a block of nodes against a block at a time.
Every comparison is exact, on whole shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marketlake.llm.corpus import bound_batches, table, text_slices
from marketlake.llm.words import mix, powers, run_hashes, split_words, text_of_words
from marketlake.session import work_root, written_out

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Sets of similarity 0.8 share a bucket of unweighted sketches with probability 1 - (1 - 0.8**6)**32 = 0.99994.
BANDS, BAND_SLOTS = 32, 6
SLOTS = BANDS * BAND_SLOTS
STEP = np.uint64(0x9E3779B97F4A7C15)
# Nodes per side, and shingles at once, when blocks of nodes are compared.
BLOCK_NODES, MATRIX_WIDTH = 1000, 4000


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of all texts: text number, hash and count, in text order.

    A text of one to four words has one shingle that holds them all.
    """
    words = split_words(texts)
    firsts = np.cumsum(words.counts) - words.counts
    length = np.minimum(words.counts, SHINGLE_WORDS)
    n = np.where(words.counts > 0, words.counts - length + 1, 0)
    text = text_of_words(n)
    starts = np.arange(len(text)) + (firsts - (np.cumsum(n) - n))[text]
    hashes = run_hashes(words.hashes, starts, starts + length[text])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    return text[at], hashes[at], np.diff(np.append(at, len(hashes)))


def sketch(text: np.ndarray, hashes: np.ndarray, weights: np.ndarray, texts: int) -> np.ndarray:
    """ProbMinHash sketches, one row of slots per text; texts without shingles have zeros."""
    slots = np.zeros(texts * SLOTS, np.uint64)
    first = np.full(texts * SLOTS, np.inf)
    total = np.bincount(text, weights, texts)
    rate = np.maximum(total, 1)
    until = SLOTS * (math.log(SLOTS) + 2) / rate  # by then, most sketches are full
    time, arrival = np.zeros(len(hashes)), np.zeros(len(hashes), np.uint64)
    drawn = np.zeros(len(hashes), bool)  # has an arrival that is still to be placed
    going = np.arange(len(hashes))
    while len(going):
        live, waiting = going, []
        while len(live):
            fresh = live[~drawn[live]]
            arrival[fresh] += np.uint64(1)
            chance = mix(hashes[fresh] + arrival[fresh] * STEP)
            time[fresh] -= np.log(((chance >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / weights[fresh]
            drawn[fresh] = True
            inside = time[live] <= until[text[live]]
            waiting.append(live[~inside])
            live = live[inside]
            drawn[live] = False
            slot = mix(hashes[live] ^ (arrival[live] * np.uint64(0xD1342543DE82EF95))) % np.uint64(SLOTS)
            place = text[live] * SLOTS + slot.astype(np.int64)
            np.minimum.at(first, place, time[live])
            won = first[place] == time[live]
            slots[place[won]] = hashes[live[won]]
        # A full sketch is final: what comes later than `until` loses everywhere.
        open_texts = np.isinf(first.reshape(texts, SLOTS)).any(axis=1)
        until = until * 2
        going = np.concatenate(waiting)
        going = going[open_texts[text[going]]]
    return slots.reshape(texts, SLOTS)


def band_keys(slots: np.ndarray) -> np.ndarray:
    """One bucket key per band of each sketch."""
    grouped = slots.reshape(len(slots), BANDS, BAND_SLOTS) * powers(int(STEP), BAND_SLOTS)
    return mix(grouped.sum(axis=2, dtype=np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64) * STEP)


def buckets(text: np.ndarray, hashes: np.ndarray, counts: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket keys of all texts and the text of each, in text order.

    Texts that repeat shingles have the keys of their set as well.
    """
    keys = band_keys(sketch(text, hashes, counts.astype(float), texts))
    repeats = np.zeros(texts, bool)
    repeats[text[counts > 1]] = True
    inside = repeats[text]
    number = np.cumsum(repeats) - 1
    of_sets = band_keys(sketch(number[text[inside]], hashes[inside], np.ones(inside.sum()), int(repeats.sum())))
    owner = np.repeat(np.concatenate([np.arange(texts), np.flatnonzero(repeats)]), BANDS)
    order = np.argsort(owner, kind="stable")
    return np.concatenate([keys, of_sets]).ravel()[order], owner[order]


def _per_text(values: np.ndarray, text: np.ndarray, texts: int) -> pa.Array:
    offsets = np.searchsorted(text, np.arange(texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def nodes_of(text: np.ndarray, hashes: np.ndarray, counts: np.ndarray, texts: int) -> pa.Array:
    """A hash of the shingles of each text, null without words."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes * STEP + counts.astype(np.uint64)), out=sums[1:])
    edges = np.searchsorted(text, np.arange(texts + 1))
    return pa.array(mix(sums[edges[1:]] - sums[edges[:-1]]).view(np.int64), mask=edges[1:] == edges[:-1])


def sketched(docs: DataFrame, id_column: str, text_column: str, output: str) -> DataFrame:
    """`id`, `node` (a hash of the shingles, null without words) and `output`.

    `output` is "bands" (bucket keys), "shingles" (the set, as 32-bit hashes)
    or "node" (nothing more).
    """
    kinds = {"bands": ", bands array<long>", "shingles": ", shingles array<int>", "node": ""}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            n = part.num_rows
            text, hashes, counts = shingles(part.column("text"))
            columns = [part.column("id"), nodes_of(text, hashes, counts, n)]
            if output == "bands":
                keys, owner = buckets(text, hashes, counts, n)
                columns.append(_per_text(keys.view(np.int64), owner, n))
            elif output == "shingles":
                columns.append(_per_text(hashes.astype(np.uint32).view(np.int32), text, n))
            yield pa.RecordBatch.from_arrays(columns, names=["id", "node", output][: len(columns)])

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return source.mapInArrow(run, f"id {dict(source.dtypes)['id']}, node long{kinds[output]}")


def with_nodes(docs: DataFrame, text_column: str) -> DataFrame:
    """The rows of `docs` and, as a last column, the node of each."""
    name = "node"
    while name in docs.columns:
        name += "_"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text_column):
            text, hashes, counts = shingles(part.column(text_column))
            node = nodes_of(text, hashes, counts, part.num_rows)
            yield pa.RecordBatch.from_arrays([*part.columns, node], names=[*part.schema.names, name])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(name, LongType())]))


def shingle_sets(nodes: DataFrame, docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """`node` and `shingles` of the given nodes, once each."""
    sets = sketched(docs, id_column, text_column, "shingles").select("node", "shingles")
    return sets.join(nodes, "node", "left_semi").groupBy("node").agg(F.first("shingles").alias("shingles"))


def compare(pairs: DataFrame, docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Pairs `a`, `b` of nodes whose shingle sets have the wanted Jaccard similarity."""
    asked = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    sets = shingle_sets(asked, docs, id_column, text_column)
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b"
    )
    shared = both.select("a", "b", F.size("of_a").alias("n_a"), F.size("of_b").alias("n_b"),
                         F.size(F.array_intersect("of_a", "of_b")).alias("n"))
    return shared.where(F.col("n") >= SIMILARITY * (F.col("n_a") + F.col("n_b") - F.col("n"))).select("a", "b")


def _flat(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Nodes, roots, and the shingles with the row that each belongs to."""
    lists = rows.column("shingles").combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return rows.column("node").to_numpy(), rows.column("root").to_numpy(), lists.flatten().to_numpy(), owner


def compare_blocks(left: pa.Table, right: pa.Table) -> pa.Table:
    """Similar pairs between two blocks of nodes, by products of membership matrices."""
    if not left.num_rows or not right.num_rows:
        return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
    a, root_a, of_a, owner_a = _flat(left)
    b, root_b, of_b, owner_b = _flat(right)
    common = np.intersect1d(of_a, of_b)
    shared = np.zeros((len(a), len(b)), np.float32)
    for some in np.array_split(common, -(-len(common) // MATRIX_WIDTH) or 1):
        sides = []
        for values, owner, rows in ((of_a, owner_a, len(a)), (of_b, owner_b, len(b))):
            inside = np.isin(values, some)
            side = np.zeros((rows, len(some)), np.float32)
            side[owner[inside], np.searchsorted(some, values[inside])] = 1
            sides.append(side)
        shared += sides[0] @ sides[1].T
    sizes = np.bincount(owner_a, minlength=len(a))[:, None] + np.bincount(owner_b, minlength=len(b))
    similar = (shared >= SIMILARITY * (sizes - shared)) & (root_a[:, None] != root_b)
    at_a, at_b = np.nonzero(similar)
    return pa.table({"a": a[at_a], "b": b[at_b]})


def link_the_rest(
    tried: DataFrame, roots: DataFrame, docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Links between nodes that buckets connect and that still have different roots.

    A region is what buckets connect. Its largest linked part is not compared
    within itself; every other node meets all nodes of the region.
    """
    nodes = tried.select(F.col("a").alias("node")).union(tried.select("b")).distinct().join(roots, "node", "left")
    nodes = nodes.select("node", F.coalesce("root", "node").alias("root")).checkpoint()
    # Regions are found on linked parts, which are far fewer than their nodes.
    between = tried.join(nodes.toDF("a", "root_a"), "a").join(nodes.toDF("b", "root_b"), "b").where("root_a <> root_b")
    between = between.select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b")).distinct()
    rooted = nodes.join(components(between).toDF("root", "region"), "root").select("region", "node", "root")
    parts = rooted.groupBy("region", "root").agg(F.count("*").alias("n"))
    regions = parts.groupBy("region").agg(
        F.sum("n").alias("nodes"), F.max("n").alias("most"), F.max_by("root", F.struct("n", "root")).alias("main")
    ).where("nodes > most and nodes > 2")  # the one pair of a region of two has been compared
    members = rooted.join(regions, "region").checkpoint()
    sets = shingle_sets(members.select("node"), docs, id_column, text_column)
    rows_of_blocks = F.ceil((F.col("nodes") - F.col("most")) / BLOCK_NODES).cast("int")
    columns_of_blocks = F.ceil(F.col("nodes") / BLOCK_NODES).cast("int")
    members = members.join(sets, "node").select("*", rows_of_blocks.alias("across"), columns_of_blocks.alias("down"))
    own = F.xxhash64("node")
    left = members.where("root <> main").select(
        "region", "node", "root", "shingles", F.pmod(own, "across").cast("int").alias("x"),
        F.explode(F.sequence(F.lit(0), F.col("down") - 1)).alias("y"),
    )
    right = members.select(
        "region", "node", "root", "shingles", F.explode(F.sequence(F.lit(0), F.col("across") - 1)).alias("x"),
        F.pmod(own, "down").cast("int").alias("y"),
    )
    right = right.toDF(*right.columns)  # both sides come from one table; new columns tell them apart
    cell = ("region", "x", "y")
    return left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(compare_blocks, "a long, b long")


def moved(rows: DataFrame, column: str, moves: DataFrame) -> DataFrame:
    """`rows` with each root in `column` replaced by the one it moves to."""
    joined = rows.join(moves.toDF(column, "to"), column, "left")
    return joined.withColumn(column, F.coalesce("to", column)).select(rows.columns)


def components(edges: DataFrame) -> DataFrame:
    """`node` and `root`, the smallest node it is linked with, for nodes with edges.

    Each round moves every part to the smallest part beside it and keeps only
    links between parts, so even a long chain takes few rounds.
    """
    links = written_out(edges.union(edges.select("b", "a")).toDF("root", "near").distinct(), "links")
    roots = links.select(F.col("root").alias("node"), "root").distinct()
    while True:
        moves = links.groupBy("root").agg(F.min("near").alias("new")).where("new < root")
        further = moves.toDF("new", "far")
        moves = written_out(moves.join(further, "new", "left").select("root", F.coalesce("far", "new").alias("new")), "moves")
        roots = written_out(moved(roots, "root", moves), "roots")
        links = written_out(moved(moved(links, "root", moves), "near", moves).where("root <> near").distinct(), "links")
        if links.isEmpty():
            return roots


def join_parts(roots: DataFrame, links: DataFrame) -> DataFrame:
    """`node` and `root` after further links, worked out on the roots alone."""
    ends = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    nodes = roots.select("node").union(ends).distinct().join(roots, "node", "left")
    nodes = nodes.select("node", F.coalesce("root", "node").alias("root")).checkpoint()
    parts = links.join(nodes.toDF("a", "root_a"), "a").join(nodes.toDF("b", "root_b"), "b")
    joined = components(parts.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct())
    return nodes.join(joined.toDF("root", "top"), "root", "left").select("node", F.coalesce("top", "root").alias("root"))


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, `node`, `class_id` and `is_first`.

    Documents are in one class if links of similarity 0.8 or more lead from
    one to the other. `class_id` is the smallest id of the class, and
    `is_first` marks the rows that carry it (null ids come last). Texts with
    the same shingles have the same `node`. Null, empty and wordless texts
    have a null node and are alone in their class. Repeated rows give
    repeated rows; other columns are ignored.
    """
    work_root(docs.sparkSession)  # sets the checkpoint folder where none is set
    bands = sketched(docs, id_column, text_column, "bands").where("node is not null")
    nodes = bands.groupBy("node").agg(F.first("bands").alias("bands"))
    placed = nodes.select("node", F.explode(F.array_distinct("bands")).alias("bucket"))
    # Buckets of one group mostly share their smallest node, so a node has few centres.
    centre = placed.groupBy("bucket").agg(F.min("node").alias("centre"), F.count("*").alias("n"))
    shared = placed.join(centre.where("n > 1"), "bucket").select("node", "centre")
    tried = shared.where("node <> centre").select(
        F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")
    )
    tried = tried.distinct().checkpoint()
    links = compare(tried, docs, id_column, text_column).checkpoint()
    roots = components(links)

    more = link_the_rest(tried, roots, docs, id_column, text_column).checkpoint()
    if not more.isEmpty():
        roots = join_parts(roots, more)

    rows = sketched(docs, id_column, text_column, "node").join(roots, "node", "left")
    rows = rows.select("id", "node", F.coalesce("root", "node").alias("root")).checkpoint()
    firsts = rows.where("root is not null").groupBy("root").agg(F.min("id").alias("class_id"))
    classed = rows.join(firsts, "root", "left")
    class_id = F.when(F.col("root").isNull(), F.col("id")).otherwise(F.col("class_id"))
    return classed.select(
        F.col("id").alias(id_column), "node", class_id.alias("class_id"), class_id.eqNullSafe(F.col("id")).alias("is_first")
    )


def keep_first(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of each near-duplicate class: the one with the smallest id.

    All columns pass through. Of repeated rows one stays; rows without words
    are no duplicates and stay.
    """
    bound_batches(docs.sparkSession)
    firsts = near_duplicate_classes(docs, id_column, text_column).where("is_first and node is not null")
    # A null id equals a null id within a struct.
    firsts = firsts.groupBy(F.struct(F.col(id_column).alias("id"), "node").alias("key")).agg(F.count("*").alias("copies")).checkpoint()
    rows = with_nodes(docs, text_column)
    node = F.col(rows.columns[-1])
    keyed = rows.select(F.struct(*docs.columns).alias("row"), F.struct(F.col(id_column).alias("id"), node.alias("node")).alias("key"))
    kept = keyed.join(firsts, "key", "left").where("key.node is null or copies is not null")
    if not firsts.where("copies > 1").isEmpty():  # only repeated rows need a shuffle of whole texts
        apart = F.when(F.col("key.node").isNull(), F.monotonically_increasing_id())
        kept = kept.withColumn("apart", apart).dropDuplicates(["key", "apart"])
    return kept.select("row.*")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(table(spark, folder, "documents")).select("doc_id", "class_id")
