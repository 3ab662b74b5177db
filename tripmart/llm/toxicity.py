"""A toxicity score that does not depend on which group of people a text names.

The classifier is a logistic regression on the presence of words. Texts that only name a
group are often labelled toxic more than their share, and a plain classifier then takes
the name itself for an insult. So each labelled text that names a group gets a twin in
which the name is swapped for another of its kind, and training is penalised for every
change of score between the two.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.storage import stored
from tripmart.llm.word_hashes import PUNCTUATION, text_slices, word_hashes

#: Names of groups that stand for each other in a swap, one row for each kind.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("black", "white", "asian", "latino", "arab"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "natives", "refugees", "foreigners"),
    ("old", "young"),
    ("disabled", "blind", "deaf"),
)


@dataclass(frozen=True)
class Training:
    """Bounds and weights of training."""

    #: Labelled rows that are learnt from at most, chosen by a hash of their id.
    max_rows: int = 20_000
    #: Words whose presence the score may use.
    max_words: int = 1_000
    #: A word counts when its toxic rows are this many standard deviations off their usual share.
    min_deviation: float = 4.0
    #: Weight of squared score changes between twins, and of squared word weights.
    swap_penalty: float = 5.0
    ridge: float = 1e-4
    steps: int = 1_000


@dataclass(frozen=True)
class Model:
    """Weights by word hash; hashes are sorted."""

    words: np.ndarray
    weights: np.ndarray
    base: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        found = [np.zeros(0)]
        for part in text_slices(texts):
            hashes, offsets = word_hashes(part, PUNCTUATION)
            row = np.repeat(np.arange(len(part)), np.diff(offsets))
            at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            hit = self.words[at] == hashes if len(self.words) else np.zeros(len(hashes), dtype=bool)
            pairs = np.unique(row[hit] * len(self.words) + at[hit])
            sums = np.bincount(pairs // max(len(self.words), 1), self.weights[pairs % max(len(self.words), 1)], len(part))
            found.append(1 / (1 + np.exp(-np.clip(self.base + sums, -30, 30))))
        return np.concatenate(found)


def _swaps() -> dict[int, int]:
    """For the hash of each identity term, that of the next one of its kind."""
    swaps = {}
    for kind in IDENTITY_TERMS:
        hashes = word_hashes(pa.array(kind))[0].tolist()
        swaps |= dict(zip(hashes, hashes[1:] + hashes[:1], strict=True))
    return swaps


def fit(features: np.ndarray, twins: np.ndarray, labels: np.ndarray, training: Training) -> tuple[np.ndarray, float]:
    """Weights and base of the regression, by gradient steps with momentum.

    ``twins`` are the features of the same texts with identity terms swapped.
    """
    swapped = np.flatnonzero((features != twins).any(axis=1))
    change = features[swapped] - twins[swapped]
    # Both classes weigh the same, however rare toxic texts are.
    toxic = float(np.clip(labels.mean(), 1e-3, 1 - 1e-3)) if len(labels) else 0.5
    shares = np.where(labels == 1, 0.5 / toxic, 0.5 / (1 - toxic)).astype(np.float32) / max(len(labels), 1)
    weights, base = np.zeros(features.shape[1], dtype=np.float32), 0.0
    speed, base_speed = np.zeros_like(weights), 0.0

    def steepest(rows: np.ndarray, counts: np.ndarray) -> float:
        # A random start, as swaps cancel out in any direction that treats terms alike.
        direction = np.random.default_rng(0).normal(size=features.shape[1]).astype(np.float32)
        length = 1.0
        for _ in range(20):
            direction = rows.T @ (counts * (rows @ direction))
            length = float(np.linalg.norm(direction)) or 1.0
            direction /= length
        return length

    penalty = training.swap_penalty / max(len(swapped), 1)
    curve = steepest(features, shares) / 2 + 0.5
    if len(swapped):
        curve += penalty * steepest(change, np.ones(len(swapped), dtype=np.float32))
    for _ in range(training.steps):
        error = shares * (1 / (1 + np.exp(-np.clip(features @ weights + base, -30, 30))) - labels)
        slope = features.T @ error + training.ridge * weights
        if len(swapped):
            slope += penalty * (change.T @ (change @ weights))
        speed, base_speed = 0.95 * speed - slope / curve, 0.95 * base_speed - float(error.sum()) / curve
        weights, base = (weights + speed).astype(np.float32), base + base_speed
    return weights, base


def train(labelled: DataFrame, training: Training = Training()) -> Model:
    """Learn from ``doc_id, text, toxic``; at most ``training.max_rows`` rows are used.

    Rows without a text count as empty; without any usable row every score is one half.
    """

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for part in text_slices(batch.column("text")):
                hashes, offsets = word_hashes(part, PUNCTUATION)
                rows += [np.unique(x).view(np.int64) for x in np.split(hashes, offsets[1:-1])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array(rows, pa.list_(pa.int64()))], ["toxic", "words"]
            )

    sample = labelled.select("text", F.col("toxic").cast("int").alias("toxic"))
    sample = stored(sample.mapInArrow(distinct_words, "toxic int, words array<long>"), "labelled")
    totals = sample.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    if not totals["n"]:
        return Model(np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.float32), 0.0)
    share = F.lit(totals["toxic"] / totals["n"])
    # How far a word's toxic rows are from what their number would give by chance.
    excess = F.abs(F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share) + 0.5)
    swaps = _swaps()
    terms = [int(np.uint64(h).view(np.int64)) for h in swaps]
    counted = sample.select("toxic", F.explode("words").alias("word")).groupBy("word")
    counted = counted.agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic"))
    best = counted.filter(excess >= training.min_deviation).orderBy(excess.desc(), "word").limit(training.max_words)
    chosen = {row["word"] for row in best.collect()}
    chosen |= {row["word"] for row in counted.filter(F.col("word").isin(terms)).collect()}
    words = np.sort(np.array(sorted(chosen), dtype=np.int64).view(np.uint64))
    if any(np.uint64(h) in words for h in swaps):
        words = np.unique(np.concatenate([words, np.array(list(swaps), dtype=np.uint64)]))
    kept = F.array(*[F.lit(int(w)) for w in words.view(np.int64)])
    rows = sample.select("toxic", F.array_intersect("words", kept).alias("words")).collect()  # at most `max_rows`
    features = np.zeros((len(rows), len(words)), dtype=np.float32)
    twins = np.zeros_like(features)
    place = {int(w): k for k, w in enumerate(words)}
    for k, row in enumerate(rows):
        own = np.array(row["words"], dtype=np.int64).view(np.uint64).tolist()
        features[k, [place[w] for w in own]] = 1
        twins[k, [place[swaps.get(w, w)] for w in own]] = 1
    weights, base = fit(features, twins, np.array([row["toxic"] for row in rows], dtype=np.float32), training)
    return Model(words, weights, base)


def score_texts(docs: DataFrame, model: Model, limit: float = 0.7, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, score, predicted``.

    ``score`` is from 0 to 1, higher for texts likelier to be toxic; ``predicted`` is 1 from
    ``limit`` on. A null or empty text gets the score of a text without any known word. Rows
    that repeat are scored alike; an empty table gives an empty result; other columns are
    ignored, whatever their names.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column("doc_id"), pa.array(model.scores(batch.column("text")), pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score"])

    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    scored = rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.withColumn("predicted", (F.col("score") >= limit).cast("int"))


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """``text, toxic`` of at most ``max_rows`` labelled documents, chosen by a hash of the id.

    A document with several labels is toxic if one of them says so.
    """
    chosen = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    # The bound on the sample is also the bound on what is broadcast.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
