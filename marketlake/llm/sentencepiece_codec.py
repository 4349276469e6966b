"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

The encoder keeps an agenda of adjacent symbol pairs ordered by piece score:
the best pair is merged first, leftmost on equal scores, and its new
neighbours join the agenda. A vocabulary whose pieces never continue past a
word into the following space lets texts be cut before each run of spaces, so
each distinct word is merged once per worker and looked up afterwards. New
words of ordinary length are merged together: their agendas are the rows of
one matrix, and every step merges the best pair of each row.

Every whole text is also encoded by the sentencepiece library; a difference
stops the job. Decoding is the library's.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from marketlake.llm.corpus import table, text_slices, tokenizer_file

SPACE = "▁"
MODEL = "piece_bpe_32k.model"
# Words remembered per worker before the memory is emptied and filled anew.
REMEMBERED_WORDS = 200_000
# Texts compared with the library at once, so that few of its ids are held.
COMPARED = 16
# Longer words are merged one by one and not remembered.
SHORT_WORD = 40
NO_PAIR = np.iinfo(np.int32).max


class PairTable:
    """Which two pieces merge into which piece, for arrays of pairs.

    Keys lie in slots chosen by a multiplicative hash; keys that lose their
    slot to another one move on to the next level.
    """

    BITS = 20

    def __init__(self, keys: np.ndarray, merged: np.ndarray):
        self.levels: list[tuple[np.uint64, np.ndarray, np.ndarray]] = []
        factor = 0x9E3779B97F4A7C15
        while len(keys):
            slots = self._slots(keys, np.uint64(factor))
            held = np.full(1 << self.BITS, -1, np.int64)
            held[slots] = keys
            stored = held[slots] == keys
            value = np.zeros(1 << self.BITS, np.int32)
            value[slots[stored]] = merged[stored]
            self.levels.append((np.uint64(factor), held, value))
            keys, merged = keys[~stored], merged[~stored]
            factor = (factor * 0xD1342543DE82EF95 + 2) % 2**64 | 1

    def _slots(self, keys: np.ndarray, factor: np.uint64) -> np.ndarray:
        return (keys.astype(np.uint64) * factor) >> np.uint64(64 - self.BITS)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The merged piece of each key, or -1."""
        out = np.full(len(keys), -1, np.int32)
        for factor, held, value in self.levels:
            slots = self._slots(keys, factor)
            hit = held[slots] == keys
            out[hit] = value[slots[hit]]
        return out


class AgendaEncoder:
    """Encodes text with the merge rules of one sentencepiece BPE model."""

    def __init__(self, model_file: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = self.library.vocab_size()
        usable = [
            i for i in range(size)
            if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i))
        ]
        self.pieces = {
            self.library.id_to_piece(i): (self.library.get_score(i), i) for i in usable
        }
        self.bytes = {
            int(self.library.id_to_piece(i)[3:5], 16): i
            for i in range(size) if self.library.is_byte(i)
        }
        self.end = self.library.eos_id()
        self.crosses = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.pieces)
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.known: dict[str, tuple[int, ...]] = {}
        self._prepare_matrix(size)

    def _prepare_matrix(self, size: int) -> None:
        self.size = size
        self.letters = np.full(0x110000, -1, np.int32)
        ranks = {s: r for r, s in enumerate(sorted({s for s, _ in self.pieces.values()}, reverse=True))}
        self.rank = np.full(size + 1, NO_PAIR, np.int32)  # the last entry answers for "no piece"
        for letter in range(128):  # letters without a piece of their own are one byte each
            self.letters[letter] = self.bytes.get(letter, -1)
        keys, merged = [], []
        for piece, (score, i) in self.pieces.items():
            self.rank[i] = ranks[score]
            if len(piece) == 1:
                self.letters[ord(piece)] = i
            for cut in range(1, len(piece)):
                left, right = self.pieces.get(piece[:cut]), self.pieces.get(piece[cut:])
                if left and right:
                    keys.append(left[1] * size + right[1])
                    merged.append(i)
        self.pairs = PairTable(np.array(keys, np.int64), np.array(merged, np.int32))

    def merge(self, text: str) -> tuple[int, ...]:
        """Ids of one normalised stretch of text, by the agenda."""
        symbols: list[str] = list(text)
        before = list(range(-1, len(symbols) - 1))
        after = [*range(1, len(symbols)), -1]
        agenda: list[tuple[float, int, int, str]] = []

        def propose(left: int, right: int) -> None:
            if left >= 0 and right >= 0:
                pair = symbols[left] + symbols[right]
                if pair in self.pieces:
                    heapq.heappush(agenda, (-self.pieces[pair][0], left, right, pair))

        for left in range(len(symbols) - 1):
            propose(left, left + 1)
        while agenda:
            _, left, right, pair = heapq.heappop(agenda)
            if after[left] != right or symbols[left] + symbols[right] != pair or not symbols[left]:
                continue  # one of the two has been merged with another symbol since
            symbols[left], symbols[right] = pair, ""
            after[left] = after[right]
            if after[right] >= 0:
                before[after[right]] = left
            propose(before[left], left)
            propose(left, after[left])
        ids: list[int] = []
        for symbol in filter(None, symbols):
            if symbol in self.pieces:
                ids.append(self.pieces[symbol][1])
            elif self.bytes:
                ids.extend(self.bytes[b] for b in symbol.encode())
            elif not ids or ids[-1] != self.library.unk_id():
                ids.append(self.library.unk_id())
        return tuple(ids)

    def merge_short(self, words: list[str]) -> list[tuple[int, ...]]:
        """Ids of many short words, merged side by side."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        width = int(lengths.max()) + 1  # each row ends with an empty place
        places = np.arange(len(words) * width).reshape(-1, width)
        symbols = np.full(places.shape, -1, np.int32)
        symbols[np.arange(width) < lengths[:, None]] = self.letters[codes]
        after, before = places + 1, places - 1
        after[:, -1] = before[:, 0] = places[:, -1]

        def propose(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            pieces = np.full(left.shape, -1, np.int32)
            real = (left >= 0) & (right >= 0)
            pieces[real] = self.pairs.find(left[real].astype(np.int64) * self.size + right[real])
            return pieces

        offered = np.full(places.shape, -1, np.int32)  # pieces that neighbours would make
        offered[:, :-1] = propose(symbols[:, :-1], symbols[:, 1:])
        agenda = self.rank[offered]
        rows = np.arange(len(words))
        done, ranks = symbols, agenda
        symbols, offered, agenda, after, before = (x.reshape(-1) for x in (symbols, offered, agenda, after, before))
        while len(rows):
            best = rows * width + ranks[rows].argmin(axis=1)
            going = agenda[best] != NO_PAIR
            rows, best = rows[going], best[going]
            gone = after[best]
            symbols[best], symbols[gone] = offered[best], -1
            agenda[gone] = NO_PAIR
            after[best] = after[gone]
            before[after[gone]] = best
            left = np.concatenate([before[best], best])
            offered[left] = propose(symbols[left], symbols[np.concatenate([best, after[best]])])
            agenda[left] = self.rank[offered[left]]
        counts = (done >= 0).sum(axis=1)
        ids, ends = done[done >= 0].tolist(), np.cumsum(counts).tolist()
        out = [tuple(ids[a:b]) for a, b in zip([0, *ends], ends, strict=False)]
        unknown = np.add.reduceat(self.letters[codes] < 0, np.cumsum(lengths) - lengths)
        for i in np.flatnonzero(unknown).tolist():  # letters that take several bytes
            out[i] = self.merge(words[i])
        return out

    def learn(self, words: list[str]) -> dict[str, tuple[int, ...]]:
        """Merge new words, those of like length together."""
        words = sorted(words, key=len)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        merged: list[tuple[int, ...]] = []
        for width in (6, 9, 13, 20, SHORT_WORD):  # words of like length share a matrix
            some = words[len(merged) : int(np.searchsorted(lengths, width, "right"))]
            if some:
                merged += self.merge_short(some)
        merged += map(self.merge, words[len(merged) :])
        return dict(zip(words, merged, strict=True))

    def cut(self, text: str) -> str:
        """The normalised text, with a space between stretches that merge on their own."""
        text = self.library.normalize(text)
        if self.crosses or not text:
            return text
        if SPACE * 2 in text or not text.startswith(SPACE) or text.endswith(SPACE):
            return " ".join(self.words.findall(text))
        return text.replace(SPACE, " " + SPACE)[1:]

    def encode_flat(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all whole texts end to end, each closed by the end id, and where each text starts.

        The last start is the number of ids.
        """
        cut = pc.split_pattern(pa.array([self.cut(text) for text in texts], pa.large_string()), " ")
        words = cut.flatten().dictionary_encode()
        names, codes = words.dictionary.to_pylist(), words.indices.to_numpy()
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = [name for name in names if name and name not in self.known]
        if new:
            self.known.update(self.learn(new))
        pieces = [self.known[name] if name else () for name in names]  # an empty text is one empty word
        for name in new:
            if len(name) > SHORT_WORD:
                del self.known[name]

        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        held = np.fromiter(chain.from_iterable(pieces), np.int32, int(sizes.sum()))
        taken = sizes[codes]  # ids of each word of the texts
        before = np.concatenate([[0], np.cumsum(taken)])
        texts_end = before[cut.offsets.to_numpy()[1:]]
        starts = np.concatenate([[0], texts_end + np.arange(1, len(texts) + 1)])
        ids = np.full(starts[-1], self.end, np.int32)
        inside = np.ones(len(ids), bool)
        inside[starts[1:] - 1] = False
        ids[inside] = held[np.arange(before[-1]) + np.repeat((np.cumsum(sizes) - sizes)[codes] - before[:-1], taken)]
        return ids, starts

    def compare(self, texts: list[str], ids: np.ndarray, starts: np.ndarray) -> list[str]:
        """Stop if the library encodes any text differently; return the decoded texts."""
        decoded: list[str] = []
        for at in range(0, len(texts), COMPARED):
            theirs = self.library.encode(texts[at : at + COMPARED], add_eos=True, num_threads=1)
            for row, listed in enumerate(theirs, at):
                if ids[starts[row] : starts[row + 1]].tolist() != listed:
                    raise ValueError("the agenda and the library encode a text differently")
            decoded += map(self.library.decode, theirs)
        return decoded

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each whole text, closed by the end id."""
        ids, starts = self.encode_flat(texts)
        self.compare(texts, ids, starts)
        return [ids[a:b].tolist() for a, b in pairwise(starts)]


@lru_cache(maxsize=1)
def encoder_of(model_file: str) -> AgendaEncoder:
    """One encoder per worker process, kept from task to task."""
    return AgendaEncoder(model_file)


def encode_texts(docs: DataFrame, model_file: str, column: str = "text", keep_text: bool = True) -> DataFrame:
    """Add `token_ids` (array<int>, closed by the end id) and `decoded_text`.

    A null or empty text has the end id alone and decodes to an empty string.
    All other columns pass through, and the text itself unless `keep_text` is
    false; existing columns of the two new names are replaced.
    """
    kept = docs.drop("token_ids", "decoded_text")
    added = [StructField("token_ids", ArrayType(IntegerType())), StructField("decoded_text", StringType())]
    passed = [name for name in kept.columns if keep_text or name != column]
    schema = StructType([*(kept.schema[name] for name in passed), *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(model_file)
        for part in text_slices(batches, column):
            texts = [text or "" for text in part.column(column).to_pylist()]
            ids, starts = encoder.encode_flat(texts)
            decoded = encoder.compare(texts, ids, starts)
            lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays(
                [*map(part.column, passed), lists, pa.array(decoded, pa.string())],
                names=[*passed, "token_ids", "decoded_text"],
            )

    return kept.mapInArrow(run, schema)


def piece_digests(encoded: DataFrame) -> DataFrame:
    """Token count and digests of the ids and of the decoded text per document."""
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with the 32,000-piece vocabulary and decoded again."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return piece_digests(encode_texts(docs, tokenizer_file(MODEL), keep_text=False))
