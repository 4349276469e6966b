"""Benchmark passages inside training documents, found by SimHash.

For each benchmark item, windows of as many words slide over a document. A
window's SimHash is the sign of its summed word-shingle vectors. A multi-index
splits fingerprints into eight bytes: two fingerprints that differ in at most
23 bits differ in at most two bits of some byte, so looking up each byte with
up to two bits flipped finds every item within that radius. Candidates are
verified by the exact Jaccard similarity of shingle counts.

A window without any shingle of the benchmark has similarity zero; those are
passed over before fingerprints are made.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from marketlake.llm.corpus import table, text_slices, unused_name
from marketlake.llm.words import mix, run_hashes, split_words

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# At similarity 0.8 fingerprints differ in 9.7 of 64 bits on average, deviation 2.9.
RADIUS = 23
# Benchmark text sent to every task at once; a larger benchmark takes several passes.
PART_BYTES = 8 << 20
FLIPS = np.array([0, *(1 << i for i in range(8)), *((1 << i) | (1 << j) for i, j in combinations(range(8), 2))], np.uint8)


def signs(hashes: np.ndarray) -> np.ndarray:
    """One row of 64 votes, 1 or -1, per shingle."""
    bits = np.unpackbits(mix(hashes).view(np.uint8).reshape(-1, 8), axis=1)
    return bits.astype(np.int8) * 2 - 1


def fingerprints(sums: np.ndarray) -> np.ndarray:
    """The signs of summed votes as eight bytes per row."""
    return np.packbits(sums > 0, axis=1)


def count_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two lists of shingles with their repeats."""
    values, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    in_a = np.bincount(at[: len(a)], minlength=len(values))
    in_b = np.bincount(at[len(a) :], minlength=len(values))
    return float(np.minimum(in_a, in_b).sum() / np.maximum(in_a, in_b).sum())


class SameLengthItems:
    """Items of one length: their shingles and the multi-index of their fingerprints."""

    def __init__(self, ids: list, shingles: np.ndarray):
        self.ids, self.shingles = ids, shingles
        self.prints = fingerprints(np.stack([signs(x).sum(axis=0, dtype=np.int32) for x in shingles]))
        self.index = np.zeros((8, 256, len(ids)), bool)
        for byte in range(8):
            for item, value in enumerate(self.prints[:, byte]):
                self.index[byte, value ^ FLIPS, item] = True

    def near(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows and items whose fingerprints lie within the radius."""
        found = np.zeros((len(prints), len(self.ids)), bool)
        for byte in range(8):
            found |= self.index[byte, prints[:, byte]]
        window, item = np.nonzero(found)
        distance = np.bitwise_count(prints[window] ^ self.prints[item]).sum(axis=1)
        return window[distance <= RADIUS], item[distance <= RADIUS]


class Benchmark:
    """Benchmark items by their number of words."""

    def __init__(self, ids: list, texts: list[str]):
        words = split_words(pa.array(texts, pa.string()))
        ends = np.cumsum(words.counts)
        by_length: dict[int, list] = defaultdict(list)
        for item, end, n in zip(ids, ends, words.counts.tolist(), strict=True):
            if n:
                width = min(n, SHINGLE_WORDS)
                starts = np.arange(end - n, end - width + 1)
                by_length[n].append((item, run_hashes(words.hashes, starts, starts + width)))
        self.items = {
            n: SameLengthItems([i for i, _ in some], np.stack([x for _, x in some])) for n, some in by_length.items()
        }
        self.known = {}
        for width in range(1, SHINGLE_WORDS + 1):
            some = [x.shingles.ravel() for n, x in self.items.items() if min(n, SHINGLE_WORDS) == width]
            if some:
                self.known[width] = np.unique(np.concatenate(some))

    def search(self, texts: pa.Array) -> list[list[dict]]:
        """For each text, the best window of every item found in it."""
        words = split_words(texts)
        ends = np.cumsum(words.counts)
        best: list[dict] = [{} for _ in range(len(texts))]
        for width, known in self.known.items():
            starts = np.arange(max(len(words.hashes) - width + 1, 0))
            hashes = run_hashes(words.hashes, starts, starts + width)
            hits = np.concatenate([[0], np.cumsum(self._member(hashes, known))])
            if not hits[-1]:
                continue
            for n, items in self.items.items():
                if min(n, SHINGLE_WORDS) == width:
                    self._search_length(n, n - width + 1, items, hashes, hits, words.counts, ends, best)
        return [list(found.values()) for found in best]

    @staticmethod
    def _member(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
        table = np.zeros(1 << 20, bool)
        table[known >> np.uint64(44)] = True
        out = table[hashes >> np.uint64(44)]
        out[out] = np.isin(hashes[out], known)
        return out

    @staticmethod
    def _search_length(n, per_window, items, hashes, hits, counts, ends, best) -> None:
        if len(hits) <= per_window:
            return
        starts = np.flatnonzero(hits[per_window:] > hits[:-per_window])
        text = np.searchsorted(ends, starts, "right")
        starts = starts[starts + n <= ends[text]]
        for some in np.array_split(starts, len(starts) // 20_000 + 1):
            if not len(some):
                continue
            places = np.unique(some[:, None] + np.arange(per_window))
            sums = np.zeros((len(places) + 1, 64), np.int32)
            np.cumsum(signs(hashes[places]), axis=0, out=sums[1:])
            first = np.searchsorted(places, some)
            window, item = items.near(fingerprints(sums[first + per_window] - sums[first]))
            for start, i in zip(some[window].tolist(), item.tolist(), strict=True):
                similarity = count_similarity(hashes[start : start + per_window], items.shingles[i])
                if similarity >= SIMILARITY:
                    row = int(np.searchsorted(ends, start, "right"))
                    old = best[row].get(items.ids[i])
                    if old is None or similarity > old["similarity"]:
                        best[row][items.ids[i]] = {
                            "item_id": items.ids[i], "start_word": start - int(ends[row] - counts[row]),
                            "n_words": n, "similarity": similarity,
                        }


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text", part_bytes: int = PART_BYTES
) -> DataFrame:
    """Add `leaks`: the benchmark items that a document holds, best window each.

    Each leak has item_id, start_word (from 0), n_words and similarity (0.8 or
    more; the earliest window on equal similarity). Documents with null, empty
    or clean text have an empty list. Benchmark rows without words are never
    found; repeated item ids count as one. `benchmark` has item_id and text.
    """
    docs = docs.drop("leaks")
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    held = items.agg(F.sum(F.octet_length("text") + 50)).first()[0] or 0
    parts = -(-held // part_bytes)
    kind = "array<struct<item_id:long,start_word:long,n_words:long,similarity:double>>"
    out = docs.withColumn("leaks", F.array().cast(kind))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        ids, texts = [r.item_id for r in rows], [r.text for r in rows]
        out = _search_part(out, ids, texts, text_column)
    return out


def _search_part(docs: DataFrame, ids: list, texts: list[str], text_column: str) -> DataFrame:
    column = unused_name(docs, "found")
    schema = StructType([*docs.schema.fields, StructField(column, docs.schema["leaks"].dataType)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark = Benchmark(ids, texts)
        for part in text_slices(batches, text_column):
            found = pa.array(benchmark.search(part.column(text_column)), part.schema.field("leaks").type)
            yield pa.RecordBatch.from_arrays([*part.columns, found], names=[*part.schema.names, column])

    return docs.mapInArrow(run, schema).withColumn("leaks", F.concat("leaks", column)).drop(column)


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in every document, one row each."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    leaks = find_leaks(docs, table(spark, folder, "benchmark"))
    return leaks.select("doc_id", F.inline("leaks"))
