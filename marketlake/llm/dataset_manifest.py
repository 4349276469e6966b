"""Merkle manifest of a dataset, and the check of received rows against it.

Every row is a leaf. Per group, and then over the groups' roots, runs of three
nodes become their hash until one root remains. Hashing follows time-forward
processing: nodes are labelled from the leaves up, a priority queue ordered by
label delivers each digest to its parent, and a sweep over the labels in
reverse delivers the proofs (the siblings' digests on the way to the root) back
to the leaves. The queue is external: Spark sorts the nodes by label, a task
settles one block of a tree after another from that order, and the digest of a
block waits in a table for the pass that settles the level above.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial
from heapq import heappop, heappush
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.session import work_root

RUN = 3  # nodes that become one
BLOCK_LEVELS = 7  # levels that a block covers: 2187 leaves
# A proof lists the levels from the leaf up; each has the digests left and right of the node.
SIDES, LEVELS = "|", " "


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_digest(columns: list[Column]) -> Column:
    """Hash of a row: `-` for null, else the value's size in bytes, a colon and the value."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def settle(leaves: list[str], levels: int) -> tuple[str, list[str]]:
    """Root of a block after `levels` levels, and the proof of each leaf up to it."""
    parent: list[int] = []
    start, count = 0, len(leaves)
    for _ in range(levels):
        parent += [start + count + i // RUN for i in range(count)]
        start, count = start + count, -(-count // RUN)
    nodes, runs = list(leaves), {}
    queue = [(parent[i], i) for i in range(len(leaves))] if levels else []
    while queue:
        label, children = queue[0][0], []
        while queue and queue[0][0] == label:
            children.append(heappop(queue)[1])
        nodes.append(digest("".join(nodes[c] for c in children)))
        runs[label] = children
        if label < len(parent):
            heappush(queue, (parent[label], label))
    proofs = [""] * len(nodes)
    for label in range(len(nodes) - 1, len(leaves) - 1, -1):
        children = runs[label]
        for place, child in enumerate(children):
            left, right = (("".join(nodes[c] for c in side)) for side in (children[:place], children[place + 1 :]))
            proofs[child] = left + SIDES + right + LEVELS + proofs[label]
    return nodes[-1], proofs[: len(leaves)]


def fold(leaf: str, proof: str) -> str:
    """The root that a leaf leads to with the siblings of its proof."""
    for level in proof.split():
        left, right = level.split(SIDES)
        leaf = digest(left + leaf + right)
    return leaf


def blocks(batches: Iterator[pa.RecordBatch], deep: int) -> Iterator[pa.Table]:
    """One block of `deep` levels after another; rows come sorted by tree and place."""
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        keys = list(zip(batch.column("tree").to_pylist(), (p // RUN**deep for p in batch.column("place").to_pylist()), strict=True))
        start = 0
        for key, rows in groupby(keys):
            if held and key != current:
                yield pa.Table.from_batches(held)
                held = []
            count = sum(1 for _ in rows)
            held.append(batch.slice(start, count))
            current, start = key, start + count
    if held:
        yield pa.Table.from_batches(held)


def settled(block: pa.Table, deep: int) -> tuple[str, list[str], int]:
    """Root and proofs of a block, and how many levels its tree has above it."""
    left = block.column("levels")[0].as_py()
    levels = min(left, deep)
    return *settle(block.column("digest").to_pylist(), levels), left - levels


def climb(batches: Iterator[pa.RecordBatch], deep: int) -> Iterator[pa.RecordBatch]:
    """Each block as one node of the level above it."""
    for block in blocks(batches, deep):
        root, _, left = settled(block, deep)
        place = block.column("place")[0].as_py() // RUN**deep
        yield from pa.table({"tree": block.column("tree")[:1], "place": [place], "digest": [root], "levels": pa.array([left], pa.int32())}).to_batches()


def descend(batches: Iterator[pa.RecordBatch], deep: int) -> Iterator[pa.RecordBatch]:
    """The proof of each node: its way through the block, then the block's own."""
    for block in blocks(batches, deep):
        above = block.column("above")[0].as_py()
        proofs = [proof + above for proof in settled(block, deep)[1]]
        yield from pa.table({"tree": block.column("tree"), "place": block.column("place"), "proof": proofs}).to_batches()


def check(batches: Iterator[pa.RecordBatch], deep: int) -> Iterator[pa.RecordBatch]:
    """What each leaf's proof holds, and which root the received leaf leads to with it."""
    for block in blocks(batches, deep):
        above = block.column("above")[0].as_py()
        proofs = [proof + above for proof in settled(block, deep)[1]]
        siblings = [digest(proof.replace(SIDES, "").replace(LEVELS, "")) for proof in proofs]
        folded = [fold(leaf, proof) for leaf, proof in zip(block.column("received").to_pylist(), proofs, strict=True)]
        kept = {name: block.column(name) for name in ("id", "digest", "subroot")}
        yield from pa.table(kept | {"proof_sha256": siblings, "folded_root": folded}).to_batches()


def in_blocks(rows: DataFrame, run: Callable, schema: str, deep: int) -> DataFrame:
    """Apply `run` to rows sorted by label, every block whole inside one task."""
    by_block = rows.repartition("tree", F.expr(f"place div {RUN**deep}"))
    return by_block.sortWithinPartitions("tree", "place").mapInArrow(partial(run, deep=deep), schema)


def placed(leaves: DataFrame, *order: str) -> DataFrame:
    """Leaves with their `place` in their tree, gapless from 0, and the `levels` above them."""
    by_range = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    numbered = by_range.withColumn("number", F.monotonically_increasing_id()).checkpoint()
    numbered = numbered.withColumn("part", F.shiftright("number", 33))
    # A tree has one row here for each partition that it reaches into.
    parts = numbered.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("number").alias("first"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("n").over(tree)
    levels = sum(((total > RUN**i).cast("int") for i in range(1, 40)), (total > 1).cast("int"))
    starts = parts.select("tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"), levels.alias("levels"))
    rows = numbered.join(starts, ["tree", "part"])
    return rows.withColumn("place", F.col("number") + F.col("shift")).drop("number", "part", "shift")


def grow(leaves: DataFrame, deep: int) -> list[DataFrame]:
    """The leaves, then the nodes that each pass leaves, down to one row per tree."""
    passes, levels = [leaves], leaves.agg(F.max("levels")).first()[0] or 0
    for _ in range(0, levels, deep):
        nodes = passes[-1].select("tree", "place", "digest", "levels")
        passes.append(in_blocks(nodes, climb, "tree string, place long, digest string, levels int", deep).checkpoint())
    return passes


def under(nodes: DataFrame, proofs: DataFrame, deep: int) -> DataFrame:
    """Nodes beside the proof of the block that they belong to."""
    above = proofs.withColumnsRenamed({"place": "block", "proof": "above"})
    return nodes.withColumn("block", F.expr(f"place div {RUN**deep}")).join(above, ["tree", "block"]).drop("block")


def deliver(passes: list[DataFrame], proofs: DataFrame, deep: int) -> DataFrame:
    """Proofs of the blocks of the lowest pass, from those of the trees' roots."""
    for nodes in reversed(passes[1:-1]):
        proofs = in_blocks(under(nodes, proofs, deep), descend, "tree string, place long, proof string", deep)
    return proofs


def manifest(
    rows: DataFrame,
    fields: list[str],
    id_column: str = "doc_id",
    group_column: str = "source",
    received: dict[str, str] | None = None,
    block_levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """One row per row: id, `leaf`, `subroot`, `root`, `proof_sha256`, `folded_root`, `verified`.

    A leaf is the hash of the `fields`. Leaves of one group ascend by id and
    lead to the group's `subroot`; groups, in byte order, lead to `root`.
    `received` names, for some fields, the column with the value that a
    receiver holds. `folded_root` is where the received row leads with the
    proof of the original one, and `verified` tells whether that is `root`.

    Null ids and null groups come first. Repeated rows are leaves like any
    other, an empty table gives an empty result, other columns are ignored.
    """
    spark = rows.sparkSession
    work_root(spark)  # sets the checkpoint folder where none is set
    held = [F.col((received or {}).get(f, f)) for f in fields]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit(""))
    leaves = rows.select(
        tree.alias("tree"), F.col(id_column).alias("id"), leaf_digest([F.col(f) for f in fields]).alias("digest"),
        leaf_digest(held).alias("received"), F.monotonically_increasing_id().alias("spread"),
    )
    passes = grow(placed(leaves, "id", "digest", "spread").drop("spread"), block_levels)  # `spread` parts rows that are all equal

    groups = placed(passes[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), "group")
    upper = grow(groups, block_levels)
    root = (upper[-1].first() or {"digest": None})["digest"]
    top = spark.createDataFrame([("", 0, "")], "tree string, place long, proof string")
    above = under(groups, deliver(upper, top, block_levels), block_levels)
    ways = in_blocks(above, descend, "tree string, place long, proof string", block_levels)
    subroots = groups.join(ways, ["tree", "place"]).select(F.col("group").alias("tree"), "digest", "proof").checkpoint()

    proofs = deliver(passes, subroots.select("tree", F.lit(0).cast("long").alias("place"), "proof"), block_levels)
    proofs = proofs.join(subroots.select("tree", F.col("digest").alias("subroot")), "tree")
    kind = dict(leaves.dtypes)["id"]
    schema = f"id {kind}, digest string, subroot string, proof_sha256 string, folded_root string"
    checked = in_blocks(under(passes[0], proofs, block_levels), check, schema, block_levels)
    return checked.select(
        F.col("id").alias(id_column), F.col("digest").alias("leaf"), "subroot", F.lit(root).alias("root"),
        "proof_sha256", "folded_root", (F.col("folded_root") == F.lit(root)).alias("verified"),
    )
