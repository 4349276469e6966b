"""Language identification by cross-parsing with suffix automata.

A suffix automaton holds every substring of a language's sample text. A text
is parsed greedily into the longest phrases that the sample contains; the
fewer phrases per letter a language needs, the closer its sample is to the
text. Automata are tables, so that thousands of stretches of text step
through all languages at once. A language's frequent letters have columns in
its table; all its other letters, as in Chinese, are in a sorted list of steps.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from marketlake.llm.corpus import learning_rows, table, text_slices

# The learning sample: whole texts of each language in hashed order, so many
# at most, and no further one once they hold so many characters. Texts longer
# than LONG come after all others, the shortest first.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS, LONG = 60, 40_000, 4000
COLUMNS = 60  # letters of one language that have columns of their own
STRETCH = 1024  # letters parsed in one lane; longer texts take several
UNKNOWN = 1  # any letter that no sample has; 0 is everything between words
LISTED = 2  # the column of letters whose steps are in the sorted list


@lru_cache(maxsize=1)
def letter_codes() -> tuple[np.ndarray, np.ndarray]:
    """All code points that are letters, and those of their small letters."""
    codes = [i for i in range(0x110000) if chr(i).isalpha()]
    return np.array(codes), np.array([ord(chr(i).lower()[0]) for i in codes])


def symbol_table(alphabet: str) -> np.ndarray:
    """The symbol of each code point; letters of the alphabet count from 2."""
    small = np.full(0x110000, UNKNOWN, np.min_scalar_type(len(alphabet) + 2))
    small[[ord(letter) for letter in alphabet]] = np.arange(len(alphabet)) + 2
    out = np.zeros_like(small)
    codes, small_codes = letter_codes()
    out[codes] = small[small_codes]
    return out


def symbols(texts: list[str], to_symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all texts, gaps between words as one 0, and the length of each text."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    out = to_symbol[codes]
    keep = out > 0
    keep[1:] |= out[:-1] > 0
    ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
    kept = np.concatenate([[0], np.cumsum(keep)])[np.concatenate([[0], ends])]
    return out[keep], np.diff(kept)


def automaton(text: list[int]) -> tuple[int, np.ndarray]:
    """Number of states of the suffix automaton, and its steps: state, symbol, next state.

    The start is state 1; there is no state 0.
    """
    following: list[dict[int, int]] = [{}, {}]
    link, length = [0, 0], [0, 0]
    last = 1
    for symbol in text:
        state = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(1)
        at = last
        while at and symbol not in following[at]:
            following[at][symbol] = state
            at = link[at]
        if at:
            other = following[at][symbol]
            if length[other] == length[at] + 1:
                link[state] = other
            else:
                copy = len(following)
                following.append(dict(following[other]))
                length.append(length[at] + 1)
                link.append(link[other])
                link[other] = link[state] = copy
                while at and following[at].get(symbol) == other:
                    following[at][symbol] = copy
                    at = link[at]
        last = state
    steps = [(state, symbol, target) for state, to in enumerate(following) for symbol, target in to.items()]
    return len(following), np.array(steps, np.int64).reshape(-1, 3)


class LanguageModel:
    """Automata of all languages in one table, each with all letters of its sample."""

    def __init__(self, samples: dict[str, list[str]]):
        self.alphabet = "".join(sorted({c.lower()[0] for texts in samples.values() for t in texts for c in t if c.isalpha()}))
        self.languages = sorted(samples)
        self.symbols = len(self.alphabet) + 2
        to_symbol = symbol_table(self.alphabet)
        self.columns = np.full((len(self.languages), self.symbols), UNKNOWN, np.uint8)
        self.columns[:, 0] = 0
        parts, self.roots, states = [np.zeros((0, 4), np.int64)], [], 0
        for columns, language in zip(self.columns, self.languages, strict=True):
            text = symbols(samples[language], to_symbol)[0].tolist()
            letters = [s for s, _ in Counter(s for s in text if s).most_common()]
            columns[letters] = LISTED
            columns[letters[:COLUMNS]] = np.arange(len(letters[:COLUMNS])) + LISTED + 1
            count, steps = automaton(text)
            parts.append(np.column_stack([steps + [states, 0, states], columns[steps[:, 1]]]))
            self.roots.append(states + 1)
            states += count
        state, symbol, target, column = np.concatenate(parts).T
        self.width = int(self.columns.max(initial=LISTED)) + 1
        self.steps = np.zeros(states * self.width, np.int32)
        listed = column == LISTED
        self.steps[(state * self.width + column)[~listed]] = target[~listed]
        keys = (state * self.symbols + symbol)[listed]
        order = np.argsort(keys)
        self.keys, self.targets = keys[order], target[listed][order]
        # Where a new phrase stands after its first letter.
        roots = np.array(self.roots, np.int64)[:, None]
        begun = self.follow(np.repeat(roots, self.symbols, axis=1), np.arange(self.symbols))
        self.begun = np.where(begun == 0, roots, begun)

    def follow(self, state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """The states after one more symbol, one row per language; 0 where the phrase ends."""
        column = self.columns[:, symbol]
        after = self.steps[state * self.width + column]
        if len(self.keys):
            row, lane = np.nonzero(column == LISTED)
            keys = state[row, lane] * self.symbols + symbol[lane]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            after[row, lane] = np.where(self.keys[at] == keys, self.targets[at], 0)
        return after

    def phrases(self, text: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Phrases that each text needs in each language."""
        lanes = -(-lengths // STRETCH)
        owner = np.repeat(np.arange(len(lengths)), lanes)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        begin = (np.cumsum(lengths) - lengths)[owner] + number * STRETCH
        size = np.minimum(lengths[owner] - number * STRETCH, STRETCH)
        order = np.argsort(-size, kind="stable")
        owner, begin, size = owner[order], begin[order], size[order]
        roots = np.array(self.roots, np.int64)[:, None]
        state = np.broadcast_to(roots, (len(roots), len(owner))).copy()
        count = np.zeros(state.shape, np.int64)
        going = np.searchsorted(-size, -np.arange(STRETCH), "left")  # lanes longer than each place
        for place in range(int(size.max(initial=0))):
            n = going[place]
            symbol = text[begin[:n] + place]
            after = self.follow(state[:, :n], symbol)
            ended = after == 0
            count[:, :n] += ended
            state[:, :n] = np.where(ended, self.begun[:, symbol], after)
        out = np.zeros((len(roots), len(lengths)))
        for row, some in zip(out, count + 1, strict=True):
            row += np.bincount(owner, some, len(lengths))
        return out

    def predict(self, texts: list[str], to_symbol: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The language of each text and how clearly it leads over the next one."""
        text, lengths = symbols(texts, to_symbol)
        letters = np.add.reduceat(np.append(text > 0, False), np.minimum(np.cumsum(lengths) - lengths, len(text)))
        letters = np.where(lengths > 0, letters, 0)
        if not self.languages:
            return ["und"] * len(texts), np.zeros(len(texts))
        rate = self.phrases(text, lengths) / np.maximum(letters, 1)
        best = rate.argmin(axis=0)
        ranked = np.sort(rate, axis=0)
        lead = 1 - ranked[0] / np.maximum(ranked[1], 1e-9) if len(ranked) > 1 else np.ones(len(texts))
        names = [self.languages[b] if n else "und" for b, n in zip(best.tolist(), letters.tolist(), strict=True)]
        return names, np.where(letters > 0, np.clip(lead, 0, 1), 0.0)


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Fit on a bounded sample of rows with doc_id, text and lang."""
    size = F.char_length("text")
    order = Window.partitionBy("lang").orderBy(F.greatest(size, F.lit(LONG)), F.xxhash64("doc_id", "text"), "doc_id")
    rows = labelled.where("text is not null and lang is not null").select("lang", "text", F.row_number().over(order).alias("n"))
    before = F.sum(size).over(Window.partitionBy("lang").orderBy("n").rowsBetween(Window.unboundedPreceding, -1))
    sample = rows.where(F.col("n") <= SAMPLE_DOCUMENTS).withColumn("before", F.coalesce(before, F.lit(0)))
    samples: dict[str, list[str]] = {}
    for row in sample.where(F.col("before") < SAMPLE_CHARACTERS).orderBy("lang", "n").collect():
        samples.setdefault(row.lang, []).append(row.text + " ")
    return LanguageModel(samples)


def identify(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Add `lang_pred` and `score` (0 to 1, the lead over the next language).

    The whole text counts and nothing else. A null text, and one without any
    letter, is `und` with score 0; so is every text if nothing was learned.
    Equal phrase counts go to the first language by name. Existing columns of
    the two names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the sample

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        to_symbol = symbol_table(model.alphabet)
        for part in text_slices(batches, text_column):
            names, score = model.predict([t or "" for t in part.column(text_column).to_pylist()], to_symbol)
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(names, pa.string()), pa.array(score)], names=[*part.schema.names, "lang_pred", "score"]
            )

    return docs.mapInArrow(run, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, folder, "documents")
    model = learn_languages(docs.where(learning_rows()))
    return identify(docs.select("doc_id", (~learning_rows()).alias("held_out"), "text"), model).drop("text")
