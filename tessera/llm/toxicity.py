"""Toxicity scores that do not depend on which group a text mentions.

A logistic model over words and word beginnings is fitted with a
counterfactual penalty: identity terms in labelled texts are swapped for
those of another group, and every change of the score is penalised.  A
neutral mention of a group therefore carries no weight of its own.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import ID, bytes_udf, labelled_sample, materialise, read_corpus, text_bytes
from tessera.llm.quality_kernel import held_out

# Identity terms; each is swapped for the one beside it, in both directions.
SWAPS = [("women", "men"), ("woman", "man"), ("she", "he"), ("girls", "boys"), ("mothers", "fathers"),
         ("gay", "straight"), ("lesbian", "heterosexual"), ("transgender", "cisgender"),
         ("muslim", "christian"), ("muslims", "christians"), ("jewish", "catholic"), ("jews", "catholics"),
         ("black", "white"), ("african", "european"), ("asian", "american"), ("immigrants", "citizens"),
         ("disabled", "healthy"), ("old", "young"),
         ("frauen", "männer"), ("femmes", "hommes"), ("mujeres", "hombres")]
_SWAP = {a.encode(): b.encode() for pair in SWAPS for a, b in (pair, pair[::-1])}
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_STEM = 5


def _features(words: list[bytes]) -> Counter:
    """Words, and the first bytes of longer ones marked with ``*``."""
    counts = Counter(words)
    counts.update(word[:_STEM] + b"*" for word in words if len(word) > _STEM)
    return counts


def _words(data: bytes) -> list[bytes]:
    return data.translate(_LETTERS).split()


class ToxicityModel:
    """Weights of features; ``score`` gives a probability per text."""

    def __init__(self, vocabulary: list[bytes]):
        self.index = {word: i for i, word in enumerate(vocabulary)}
        self.weights = np.zeros(len(vocabulary))
        self.bias = 0.0

    def vector(self, words: list[bytes]) -> dict[int, float]:
        """Feature counts per hundred words; short texts count as 25 words."""
        index = self.index
        found = [index[word] for word in words if word in index]
        found += [index[stem] for stem in [word[:_STEM] + b"*" for word in words if len(word) > _STEM]
                  if stem in index]
        scale = 100.0 / max(len(words), 25)
        return {i: n * scale for i, n in Counter(found).items()}

    def score(self, data: bytes) -> float:
        vector = self.vector(_words(data))
        margin = self.bias + sum(self.weights[i] * value for i, value in vector.items())
        return float(1.0 / (1.0 + np.exp(-np.clip(margin, -40.0, 40.0))))


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None, *,
                 sample: int = 20_000, vocabulary: int = 4096, steps: int = 300,
                 fairness: float = 5.0, penalty: float = 2e-4) -> ToxicityModel:
    """Fit on at most ``sample`` labelled documents for which ``usable`` holds.

    The ``vocabulary`` features that tell the classes apart best are chosen
    by Spark over that sample; identity terms always belong to them.  The
    fit itself sees one short list of numbers per sampled document.  NULL
    labels are ignored; without labels every text scores 0.5.
    """
    usable = F.lit(True) if usable is None else usable
    rows = materialise(labelled_sample(docs, labels, "toxic", usable, sample), "toxicity-sample")
    features = bytes_udf(lambda data: list(_features(_words(data))), "array<binary>")
    totals = {row.label: row.n for row in rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    rate = F.col("toxic") / max(toxic, 1), F.col("clean") / max(clean, 1)
    telling = (rows.select("label", F.explode(features("data")).alias("word"))
               .groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
               .where("toxic + clean >= 3")
               .orderBy(F.desc(F.abs(rate[0] - rate[1]) / F.sqrt(rate[0] + rate[1])), "word")
               .limit(vocabulary).select("word").toPandas()["word"])
    known = [bytes(word) for word in telling]
    model = ToxicityModel(known + [word for word in _SWAP if word not in set(known)])

    def vectors(data: bytes) -> list[list[float]]:
        words = _words(data)
        vector = model.vector(words)
        flat = [list(map(float, vector)), list(vector.values()), [], []]
        if any(word in _SWAP for word in words):
            swapped = Counter(model.vector([_SWAP.get(word, word) for word in words]))
            swapped.subtract(vector)
            change = {i: value for i, value in swapped.items() if value}
            flat[2:] = [list(map(float, change)), list(change.values())]
        return flat

    found = (rows.select(ID, "label", bytes_udf(vectors, "array<array<double>>")("data").alias("v"))
             .orderBy(ID).toPandas())
    if not len(found):
        return model

    def flat(which: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = [len(v[which]) for v in found["v"]]
        return (np.repeat(np.arange(len(sizes)), sizes), np.concatenate([v[which] for v in found["v"]]).astype(int),
                np.concatenate([v[which + 1] for v in found["v"]]))

    _fit_weights(model, found["label"].to_numpy(float), flat(0), flat(2), steps, fairness, penalty)
    return model


def _fit_weights(model: ToxicityModel, labels: np.ndarray, texts, changes, steps: int,
                 fairness: float, penalty: float) -> None:
    """Gradient descent with Adam steps on loss, score changes and size of weights."""
    n, width = len(labels), len(model.weights)
    (row, column, value), (changed, where, change) = texts, changes
    theta = np.zeros(width + 1)
    theta[-1] = np.log((labels.sum() + 0.5) / (n - labels.sum() + 0.5))
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        margin = np.bincount(row, value * theta[column], n) + theta[-1]
        error = (1.0 / (1.0 + np.exp(-np.clip(margin, -40, 40))) - labels) / n
        moved = np.bincount(changed, change * theta[where], n) * (2.0 * fairness / n)
        gradient = np.append(np.bincount(column, value * error[row], width)
                             + np.bincount(where, change * moved[changed], width)
                             + penalty * theta[:-1], error.sum())
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        theta -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
    model.weights, model.bias = theta[:-1], float(theta[-1])


def toxicity_score(model: ToxicityModel, column: str = "text") -> Column:
    """Probability in [0, 1] that a text is toxic (NULL counts as empty)."""
    return bytes_udf(model.score, "double")(text_bytes(column))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from three quarters of the labels."""
    docs = read_corpus(spark, folder)
    model = fit_toxicity(docs, read_corpus(spark, folder, "labels"), ~held_out(4, 2))
    return (docs.select(ID, held_out(4, 2).alias("held_out"), toxicity_score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))
