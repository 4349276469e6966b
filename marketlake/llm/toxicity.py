"""Toxicity scores from weak supervision.

Many weak voters look at a text: word stems that labelled toxic texts use far
more often than clean ones, a short lexicon of insults, and writing patterns.
A generative label model estimates how accurate the voters are and how much
they repeat each other, and turns their votes into label probabilities. A
linear classifier learns these and scores all texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from marketlake.llm.corpus import learning_rows, table, text_slices
from marketlake.session import work_root

# The learning sample: so many texts of either label, by hashed id.
SAMPLE_TEXTS = 5000
# Stems considered, and stems that become voters.
CANDIDATES, VOTERS = 1500, 120
STEM_LENGTHS = (4, 5, 6)
REJECTED = 0.3  # from this score on a text counts as toxic
# Common English insults.
INSULTS = "bastard clown disgusting dumb fool freak idiot imbecile jerk loser moron pathetic scum stupid trash worthless"
PATTERNS = (r"\b(?:" + INSULTS.replace(" ", "|") + r")s?\b", r"!{2,}", r"\b(?:hate|kill|shut up|get lost)\b", r"\byou(?:'re| are)\b")
WORD = re.compile(r"\w+")


def stems(text: str) -> set[str]:
    """Beginnings of a text's words; words too short for one count whole, with a closing dot."""
    words = set(WORD.findall(text.lower()))
    return {w[:n] for w in words for n in STEM_LENGTHS if len(w) >= n} | {w + "." for w in words if len(w) < 4}


class Voters:
    """Counts what stems and patterns find in a text."""

    def __init__(self, chosen: list[str]):
        self.chosen = chosen
        self.number = {stem: i for i, stem in enumerate(chosen)}
        self.patterns = [re.compile(p) for p in PATTERNS]

    def hits(self, text: str) -> np.ndarray:
        """Hits of each stem, hits of each pattern, and the number of words."""
        text = text.lower()
        words = Counter(WORD.findall(text))
        out = np.zeros(len(self.chosen) + len(self.patterns) + 1)
        number = self.number
        for word, times in words.items():
            if len(word) < 4:
                if word + "." in number:
                    out[number[word + "."]] += times
                continue
            for n in STEM_LENGTHS:
                i = number.get(word[:n])
                if i is not None and len(word) >= n:
                    out[i] += times
        for i, pattern in enumerate(self.patterns, len(self.chosen)):
            out[i] = sum(1 for _ in pattern.finditer(text))
        out[-1] = words.total()
        return out


def label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 15) -> np.ndarray:
    """Probability of a toxic text, given votes (0 or 1) and labels that may err.

    Expectation maximisation over the voters' hit rates in toxic and in clean
    texts. A voter that agrees with others beyond what the label explains gets
    a smaller say, so that repeated evidence counts once.
    """
    chance = np.where(labels == 1, 0.95, 0.05)
    for _ in range(rounds):
        toxic, clean = chance.sum(), (1 - chance).sum()
        in_toxic = (chance @ votes + 0.5) / (toxic + 1)
        in_clean = ((1 - chance) @ votes + 0.5) / (clean + 1)
        rest = votes - np.outer(chance, in_toxic) - np.outer(1 - chance, in_clean)
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-6
        repeats = np.abs(rest.T @ rest / len(votes) / np.outer(spread, spread))
        say = 1 / np.where(repeats > 0.1, repeats, 0).sum(axis=1).clip(1)
        wrong = np.clip(np.abs(labels - chance).mean(), 0.01, 0.2)
        odds = np.log(toxic / clean) + np.where(labels == 1, 1, -1) * np.log((1 - wrong) / wrong)
        odds = odds + votes @ (say * np.log(in_toxic / in_clean)) + (1 - votes) @ (say * np.log((1 - in_toxic) / (1 - in_clean)))
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return chance


def features(hits: np.ndarray) -> np.ndarray:
    """Classifier inputs of each text: votes, how many and how dense the hits are, and a constant."""
    found, words = hits[:, :-1], hits[:, -1:].clip(1)
    stems_found = found[:, : found.shape[1] - len(PATTERNS)]
    sums = np.column_stack([(stems_found > 0).sum(axis=1), stems_found.sum(axis=1), 300 * stems_found.sum(axis=1) / words[:, 0]])
    return np.column_stack([found > 0, np.log1p(sums), np.ones(len(hits))])


def fit_linear(inputs: np.ndarray, chance: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Logistic regression on label probabilities, by Newton's method."""
    weights = np.zeros(inputs.shape[1])
    ridge = np.full(len(weights), penalty)
    ridge[-1] = 1e-3
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (p - chance) + ridge * weights
        bend = (inputs * (p * (1 - p))[:, None]).T @ inputs + np.diag(ridge)
        weights -= np.linalg.solve(bend, slope)
    return weights


def _hit_rows(rows: DataFrame, voters: Voters) -> tuple[np.ndarray, np.ndarray]:
    """Labels and hits of the bounded sample."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            hits = [voters.hits(t).tolist() for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("toxic"), pa.array(hits, pa.list_(pa.float64()))], names=["toxic", "hits"])

    found = rows.select("toxic", "text").mapInArrow(run, "toxic int, hits array<double>").toArrow()
    return found.column("toxic").to_numpy(), np.array(found.column("hits").to_pylist(), float)


def candidate_stems(sample: DataFrame, toxic: int, clean: int) -> list[str]:
    """Stems that toxic texts use more often than chance allows among all stems."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            seen = (Counter(), Counter())
            for text, label in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist(), strict=True):
                seen[label].update(stems(text))
            for label in (0, 1):
                yield pa.RecordBatch.from_pydict({
                    "stem": pa.array(seen[label].keys(), pa.string()),
                    "clean": pa.array([n * (1 - label) for n in seen[label].values()], pa.int64()),
                    "toxic": pa.array([n * label for n in seen[label].values()], pa.int64()),
                })

    counted = sample.select("toxic", "text").mapInArrow(count, "stem string, clean long, toxic long")
    counted = counted.groupBy("stem").agg(F.sum("clean").alias("c"), F.sum("toxic").alias("t")).checkpoint()
    n = F.col("t") + F.col("c")
    share = toxic / (toxic + clean)
    part = lambda k, p: F.when(k > 0, k * F.log(k / n / p)).otherwise(0)
    gain = 2 * (part(F.col("t"), share) + part(F.col("c"), 1 - share))
    likely = counted.where(F.col("t") / toxic > 4 * F.col("c") / max(clean, 1)).withColumn("gain", gain)
    best = likely.where(F.col("gain") > 2 * np.log(max(counted.count(), 2))).orderBy(F.desc("gain"), F.length("stem"), "stem")
    return [r.stem for r in best.limit(CANDIDATES).collect()]


class ToxicityModel:
    """The chosen voters and the classifier's weights."""

    def __init__(self, chosen: list[str], weights: np.ndarray):
        self.chosen, self.weights = chosen, weights

    def score(self, texts: list[str]) -> np.ndarray:
        voters = Voters(self.chosen)
        hits = np.array([voters.hits(t) for t in texts]).reshape(len(texts), -1)
        return 1 / (1 + np.exp(-np.clip(features(hits) @ self.weights, -30, 30)))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on a bounded sample of labelled documents.

    `docs` has doc_id and text, `labels` has doc_id and toxic (0 or 1). The
    sample is drawn from the labels alone, so only its few ids travel to the
    texts. Rows without text or label teach nothing. If a label is missing
    altogether, every text scores 0.
    """
    work_root(docs.sparkSession)
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id")
    # A sorted limit keeps the first rows of each partition before any meet.
    drawn = known.where("toxic = 1").limit(SAMPLE_TEXTS).union(known.where("toxic = 0").limit(SAMPLE_TEXTS))
    texts = docs.where("text is not null").select("doc_id", "text")
    sample = texts.join(F.broadcast(drawn), "doc_id").checkpoint()  # two times SAMPLE_TEXTS ids at most
    counts = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return ToxicityModel([], np.append(np.zeros(len(PATTERNS) + 3), -30.0))
    candidates = candidate_stems(sample, counts[1], counts[0])
    labels, hits = _hit_rows(sample, Voters(candidates))
    # Stems overlap; take those that catch the most toxic texts not yet caught twice.
    caught = hits[:, : len(candidates)] > 0
    open_ = np.where(labels == 1, 2, 0)
    chosen: list[int] = []
    while len(chosen) < min(VOTERS, len(candidates)):
        gains = (open_ > 0) @ caught - 3 * (labels == 0) @ caught
        gains[chosen] = 0
        if gains.max() <= 0:
            break
        chosen.append(int(gains.argmax()))
        open_ = open_ - (caught[:, chosen[-1]] & (open_ > 0))
    hits = hits[:, [*chosen, *range(len(candidates), hits.shape[1])]]
    chance = label_model((hits[:, :-1] > 0).astype(float), labels)
    return ToxicityModel([candidates[i] for i in chosen], fit_linear(features(hits), chance))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """Add `toxicity` (0 to 1) from the whole text; null texts count as empty.

    An existing column of that name is replaced; all other columns pass through.
    """
    docs = docs.drop("toxicity")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text_column):
            score = model.score([t or "" for t in part.column(text_column).to_pylist()])
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(score)], names=[*part.schema.names, "toxicity"])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("toxicity", DoubleType())]))


def learn_from_folder(spark: SparkSession, folder: str) -> ToxicityModel:
    """The model of a corpus folder, from its labels outside the held-out quarter."""
    labels = table(spark, folder, "labels").select("doc_id", "toxic").where(learning_rows())
    return learn_toxicity(table(spark, folder, "documents"), labels)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document."""
    docs = table(spark, folder, "documents").select("doc_id", (~learning_rows()).alias("held_out"), "text")
    scored = score_toxicity(docs, learn_from_folder(spark, folder))
    return scored.select("doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= REJECTED).cast("int").alias("predicted"))
