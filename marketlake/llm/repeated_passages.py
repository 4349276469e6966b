"""Removal of long repeated passages by recompression.

Words are numbered by hash, and rounds of recompression then name runs and
pairs of neighbouring symbols. A name depends on nothing but what it stands
for, so every task gives equal passages equal symbols inside, however
different the text around them. Whether a symbol ends at a place depends on at
most `CONTEXT` words on either side; each window of `WINDOW` words therefore
holds a symbol edge that every copy of the window has as well.

The documents lie in blocks ordered by id, and Spark runs two rounds between
the blocks and a hash-partitioned directory of names:

1. Each block sends the names of its symbol edges (an edge with its context)
   and learns which of them occur elsewhere.
2. Windows whose edges all occur elsewhere are verified: their hashes go to
   the directory, which tells each block which of them an earlier block has.

Names travel sorted and packed, once per block, and the answers are one bit
each. A passage that a third of all documents share thus costs one name per
block, and no task ever holds all places of a passage.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from marketlake.llm.corpus import release_unused, table, unused_name
from marketlake.llm.words import Words, mix, run_hashes, split_words, text_groups, text_of_words

WINDOW = 20
# Words per symbol after each round: doubled words, pairs, pairs of pairs.
RUN_WORDS, PAIR_WORDS, LAST_WORDS = 2, 4, 5
# An edge of a last-round symbol is settled by the symbols next to it, whose
# edges are settled by theirs: 2 + 2 + 4 words on each side.
CONTEXT = RUN_WORDS + RUN_WORDS + PAIR_WORDS
BLOCK_BYTES = 8 << 20

NAMES = "block int, bucket int, names binary"
ANSWERS = "block int, bucket int, step int, bits binary"


class Symbols(NamedTuple):
    names: np.ndarray
    firsts: np.ndarray  # first word of each symbol
    sizes: np.ndarray  # in words
    texts: np.ndarray


def join_right(symbols: Symbols, joined: np.ndarray, names: np.ndarray) -> Symbols:
    """Merge each marked symbol with the one after it."""
    after = np.flatnonzero(joined) + 1
    new, sizes = symbols.names.copy(), symbols.sizes.copy()
    new[joined], sizes[joined] = names, sizes[joined] + sizes[after]
    stays = np.ones(len(new), bool)
    stays[after] = False
    return Symbols(new[stays], symbols.firsts[stays], sizes[stays], symbols.texts[stays])


def name_runs(symbols: Symbols) -> Symbols:
    """Name runs of two equal symbols; longer runs keep their single symbols."""
    names, texts = symbols.names, symbols.texts
    same = np.append((names[:-1] == names[1:]) & (texts[:-1] == texts[1:]), False)
    alone = same.copy()
    alone[1:] &= ~same[:-1]
    alone[:-1] &= ~same[1:]
    return join_right(symbols, alone, mix(names[alone] + np.uint64(2)))


def name_pairs(symbols: Symbols, most_words: int, turn: int) -> Symbols:
    """Name pairs of a left and a right symbol; one bit of a name tells its side."""
    names, sizes, texts = symbols.names, symbols.sizes, symbols.texts
    left = (names >> np.uint64(turn)) & np.uint64(1) == 1
    pair = left[:-1] & ~left[1:] & (texts[:-1] == texts[1:]) & (sizes[:-1] + sizes[1:] <= most_words)
    pair = np.append(pair, False)
    after = np.flatnonzero(pair) + 1
    return join_right(symbols, pair, mix(names[pair] * np.uint64(0xA0761D6478BD642F) + names[after]))


def symbol_edges(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """First words of last-round symbols that have their whole context in the text."""
    texts = text_of_words(counts)
    symbols = Symbols(hashes, np.arange(len(hashes)), np.ones(len(hashes), np.int8), texts)
    symbols = name_pairs(name_pairs(name_runs(symbols), PAIR_WORDS, 7), LAST_WORDS, 23)
    ends = np.cumsum(counts)
    edges, text = symbols.firsts, symbols.texts
    whole = (edges - (ends - counts)[text] >= CONTEXT) & (ends[text] - edges >= CONTEXT)
    return edges[whole]


def bucket_of(names: np.ndarray, buckets: int) -> np.ndarray:
    """The directory part that holds a name; sorted names have sorted buckets."""
    return ((names >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def distinct(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct names and the place of each name among them, in half the memory of `np.unique`."""
    order = np.argsort(names)
    ranked = names[order]
    new = np.ones(len(names), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    ranked = ranked[new]
    at = np.zeros(len(names), np.int32)
    at[order] = np.cumsum(new, dtype=np.int32)
    at -= 1
    return ranked, at


class Block:
    """The words of one block, and what the directory has answered so far."""

    def __init__(self, docs: pa.Table, id_column: str, text_column: str, buckets: int):
        self.docs, self.buckets = docs.combine_chunks(), buckets
        texts = self.docs.column(text_column)
        self.words = split_words(texts.chunk(0) if texts.num_chunks else pa.array([], texts.type))
        ids = self.docs.column(id_column)
        self.order = pc.rank(ids, "ascending", null_placement="at_end", tiebreaker="dense").to_numpy().astype(np.int64)
        # No symbol reaches beyond its text, so a few texts at a time give the same edges.
        found = [
            inside.start + symbol_edges(self.words.hashes[inside], self.words.counts[texts])
            for texts, inside in text_groups(self.words.counts)
        ]
        self.edges = np.concatenate([np.zeros(0, np.int64), *found])
        names = run_hashes(self.words.hashes, self.edges - CONTEXT, self.edges + CONTEXT)
        self.edge_names, self.edge_at = distinct(names)
        self.edge_shared = np.bincount(self.edge_at, minlength=len(self.edge_names)) > 1

    def answered(self, answers: pa.Table, step: int, names: np.ndarray) -> np.ndarray:
        """The directory's bits for sorted names."""
        out = np.zeros(len(names), bool)
        starts = np.searchsorted(bucket_of(names, self.buckets), np.arange(self.buckets + 1))
        for row in answers.to_pylist():
            if row["step"] == step:
                a, b = starts[row["bucket"]], starts[row["bucket"] + 1]
                out[a:b] = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=b - a)
        return out

    def find_windows(self, answers: pa.Table) -> None:
        """Windows in which every edge occurs elsewhere too."""
        shared = self.edge_shared | self.answered(answers, 1, self.edge_names)
        own = np.zeros(len(self.words.hashes) + 1, np.int32)  # a block has fewer than 2**31 bytes
        own[self.edges + 1] = ~shared[self.edge_at]
        own = np.cumsum(own, dtype=np.int32)  # edges found nowhere else, before each word
        firsts = np.cumsum(self.words.counts) - self.words.counts
        n = np.maximum(self.words.counts - WINDOW + 1, 0)
        starts = np.arange(n.sum(), dtype=np.int32) + np.repeat((firsts - (np.cumsum(n) - n)).astype(np.int32), n)
        starts = starts[own[starts + WINDOW - CONTEXT + 1] == own[starts + CONTEXT]]
        self.starts = starts
        hashes = run_hashes(self.words.hashes, starts, starts + WINDOW)
        self.window_names, self.window_at = distinct(hashes)

    def covered(self, answers: pa.Table) -> np.ndarray:
        """Words inside a window that also starts earlier."""
        earlier = self.answered(answers, 2, self.window_names)
        firsts = np.cumsum(self.words.counts) - self.words.counts
        text = np.searchsorted(np.cumsum(self.words.counts), self.starts, "right")
        place = (self.order[text] << 40) + self.starts - firsts[text]
        first = np.full(len(self.window_names), np.iinfo(np.int64).max)
        np.minimum.at(first, self.window_at, place)
        repeats = self.starts[earlier[self.window_at] | (place > first[self.window_at])]
        depth = np.zeros(len(self.words.hashes) + 1, np.int32)
        np.add.at(depth, repeats, 1)
        np.add.at(depth, repeats + WINDOW, -1)
        return np.cumsum(depth, dtype=np.int32)[:-1] > 0

    def packed(self, block: int, names: np.ndarray, kind: type) -> pa.Table:
        """Names for the directory, one row per bucket that gets any."""
        bucket = bucket_of(names, self.buckets)
        to, starts = np.unique(bucket, return_index=True)
        ends = [*starts[1:], len(names)]
        held = names.astype(kind)  # keeps the low bits; the bucket stands for high ones
        return pa.table({
            "block": pa.array([block] * len(to), pa.int32()),
            "bucket": pa.array(to, pa.int32()),
            "names": pa.array([held[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
        })


def joined_few(words: Words, kept: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """`joined_words` of a few texts."""
    texts = text_of_words(words.counts)[kept]
    counts = np.bincount(texts, minlength=len(words.counts))
    starts, ends = words.starts[kept], words.ends[kept]
    inside = np.zeros(len(words.data) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    letters = words.data[np.cumsum(inside, dtype=np.int8)[:-1] > 0]
    closes = np.cumsum(ends - starts + 1) - 1  # where the space after each word goes
    out = np.full(len(letters) + len(starts), 0x20, np.uint8)
    taken = np.ones(len(out), bool)
    taken[closes] = False
    out[taken] = letters
    last = np.cumsum(counts)[counts > 0] - 1
    keeps = np.ones(len(out), bool)
    keeps[closes[last]] = False  # no space after a text's last word
    sizes = np.bincount(texts, ends - starts + 1, len(words.counts)).astype(np.int64) - (counts > 0)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out[keeps])]
    return pa.LargeStringArray.from_buffers(len(sizes), *buffers[1:]).cast(pa.string()), counts


def joined_words(words: Words, kept: np.ndarray) -> tuple[pa.ChunkedArray, np.ndarray]:
    """Kept words of each text joined by one space, and their counts."""
    parts, counts = [], [np.zeros(0, np.int64)]
    for texts, inside in text_groups(words.counts):
        starts, ends = words.starts[inside], words.ends[inside]
        low, high = (starts[0], ends[-1]) if len(starts) else (0, 0)
        few = Words(words.hashes[inside], words.counts[texts], starts - low, ends - low, words.data[low:high])
        part, count = joined_few(few, kept[inside])
        parts.append(part)
        counts.append(count)
    return pa.chunked_array(parts, pa.string()), np.concatenate(counts)


def directory(step: int) -> Callable[[pa.Table], pa.Table]:
    """Answers for one bucket: names that another block has (1) or an earlier one (2)."""
    kind = np.uint32 if step == 1 else np.uint64

    def answer(sent: pa.Table) -> pa.Table:
        sent = sent.sort_by("block")
        lists = [np.frombuffer(x, kind) for x in sent.column("names").to_pylist()]
        names = np.concatenate(lists)
        order = np.argsort(names, kind="stable")
        same = names[order][1:] == names[order][:-1]
        found = np.zeros(len(names), bool)
        found[order[1:]] = same
        if step == 1:
            found[order[:-1]] |= same
        cuts = np.cumsum([len(x) for x in lists])[:-1]
        bits = [np.packbits(x).tobytes() if x.any() else None for x in np.split(found, cuts)]
        answers = pa.table({
            "block": sent.column("block"), "bucket": sent.column("bucket"),
            "step": pa.array([step] * len(bits), pa.int32()), "bits": pa.array(bits, pa.binary()),
        })
        return answers.filter(answers.column("bits").is_valid())

    return answer


def in_blocks(
    docs: DataFrame, id_column: str, text_column: str, block_bytes: int, block: str
) -> tuple[DataFrame, int]:
    """Documents with a number `block` that rises with the id, and how many there are; null ids come last."""
    place = F.coalesce(F.col(id_column).cast("double"), F.lit(float("inf")))
    held = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    blocks = max(1, -(-held // block_bytes))
    shares = [i / blocks for i in range(1, blocks)]
    cuts = docs.agg(F.percentile_approx(place, shares, 100 * blocks)).first()[0] if shares else []
    inner = sorted({x for x in cuts or [] if abs(x) != float("inf")}) or [0.0]
    splits = [-float("inf"), *inner, float("inf")]
    placed = unused_name(docs, "place")
    dealt = Bucketizer(splits=splits, inputCol=placed, outputCol=block).transform(docs.withColumn(placed, place))
    return dealt.withColumn(block, F.col(block).cast("int")).drop(placed), len(splits) - 1


def remove_repeats(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add `kept_text`, `n_words` and `n_removed` to each document.

    A word goes if a window of 20 words covers it whose words also start at a
    smaller id, or earlier under the same id; windows are judged on the input.
    Kept words are joined by one space. Ids are numbers; null ids come after
    all others. Rows that repeat an id and its text hold the same windows at
    the same places, so neither removes the other. Null texts have no words
    and an empty `kept_text`. Columns with the three new names are replaced.
    """
    docs = docs.drop("kept_text", "n_words", "n_removed")
    block_column = unused_name(docs, "block")
    blocked, blocks = in_blocks(docs, id_column, text_column, block_bytes, block_column)
    by_block = blocked.groupBy(block_column)

    def block_of(rows: pa.Table) -> Block:
        release_unused()
        return Block(rows, id_column, text_column, blocks)

    def send_edges(key: tuple, rows: pa.Table) -> pa.Table:
        block = block_of(rows)
        return block.packed(key[0].as_py(), block.edge_names, np.uint32)

    def send_windows(key: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        block = block_of(rows)
        block.find_windows(answers)
        return block.packed(key[0].as_py(), block.window_names, np.uint64)

    def remove(key: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        block = block_of(rows)
        block.find_windows(answers)
        text, kept = joined_words(block.words, ~block.covered(answers))
        counts = block.words.counts
        out = block.docs.drop_columns(block_column)
        return out.append_column("kept_text", text).append_column("n_words", pa.array(counts)).append_column(
            "n_removed", pa.array(counts - kept)
        )

    edges = by_block.applyInArrow(send_edges, NAMES)
    shared = edges.groupBy("bucket").applyInArrow(directory(1), ANSWERS)
    windows = by_block.cogroup(shared.groupBy("block")).applyInArrow(send_windows, NAMES)
    earlier = windows.groupBy("bucket").applyInArrow(directory(2), ANSWERS)
    added = [StructField("kept_text", StringType()), StructField("n_words", LongType()), StructField("n_removed", LongType())]
    answers = shared.unionByName(earlier).groupBy("block")
    return by_block.cogroup(answers).applyInArrow(remove, StructType([*docs.schema.fields, *added]))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that occur earlier in the corpus."""
    cleaned = remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )
