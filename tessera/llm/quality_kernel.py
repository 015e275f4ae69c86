"""Quality scores from a kernel ridge model over document statistics.

Random Fourier features approximate a Gaussian kernel over a dozen
statistics of a text (lengths, repetition, shares of symbol classes).  Each
partition sums its part of the normal equations, so only one small matrix
per partition reaches the driver.  Isotonic regression on documents that
the ridge fit has not seen turns ridge scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import ID, bytes_udf, labelled_sample, materialise, read_corpus, text_bytes

# Statistics of one text, in the order text_statistics returns them.
STATISTICS = ["log_words", "log_bytes", "word_bytes", "distinct_words", "neighbour_repeats",
              "symbols", "digits", "capitals", "sentence_marks", "bars", "log_lines",
              "repeated_lines"]
_SYMBOLS = np.frombuffer(b"#*$%&<>@^~=+_{}[]\\/", np.uint8)


def text_statistics(data: bytes) -> list[float]:
    """Bounded statistics of one text; an empty text gives zeros."""
    words = data.split()
    if not words:
        return [0.0] * len(STATISTICS)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    n, lines = len(words), data.split(b"\n")
    solid = float(sum(map(len, words)))
    return [np.log1p(n), np.log1p(len(data)), min(solid / n, 40.0), len(set(words)) / n,
            sum(map(bytes.__eq__, words, words[1:])) / n,
            counts[_SYMBOLS].sum() / solid, counts[48:58].sum() / solid,
            counts[65:91].sum() / solid, counts[[33, 63]].sum() / solid, counts[124] / solid,
            np.log1p(len(lines)), 1.0 - len(set(lines)) / len(lines)]


@dataclass
class KernelModel:
    """A fitted model; ``score`` maps rows of statistics to [0, 1]."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        angles = (rows - self.mean) / self.scale @ self.frequencies + self.phases
        waves = np.cos(angles) * np.sqrt(2.0 / len(self.phases))
        return np.hstack([waves, np.ones((len(rows), 1))])

    def ridge(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.ridge(rows), self.knots, self.levels)


def isotonic(scores: np.ndarray, positives: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators over score bins: block centres and rates.

    One pseudo-observation of the overall rate per block keeps the rates of
    small blocks off 0 and 1.
    """
    if not len(scores):
        return np.array([0.0, 1.0]), np.array([0.0, 1.0])
    prior = positives.sum() / totals.sum()
    blocks: list[list[float]] = []
    for score, positive, total in zip(scores, positives, totals):
        blocks.append([score * total, positive, total])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    table = np.array(blocks)
    return table[:, 0] / table[:, 2], (table[:, 1] + prior) / (table[:, 2] + 1.0)


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column | None = None, *,
                sample: int = 20_000, features: int = 256, penalty: float = 1e-3,
                bins: int = 400, seed: int = 7) -> KernelModel:
    """Fit on at most ``sample`` labelled documents for which ``usable`` holds.

    A fifth of them, chosen by a hash of the id, calibrates the scores and
    takes no part in the ridge fit.  NULL labels are ignored.  Without any
    usable label every text scores 0.5.
    """
    usable = F.lit(True) if usable is None else usable
    statistics = bytes_udf(text_statistics, "array<double>")
    rows = materialise(
        labelled_sample(docs, labels, "quality", usable, sample)
        .select("label", (F.pmod(F.xxhash64(ID, F.lit("fold")), F.lit(5)) == 0).alias("calibrate"),
                statistics("data").alias("stats")), "quality-statistics").coalesce(16)
    width = len(STATISTICS)
    moments = rows.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(F.col("stats")[i]).alias(f"m{i}") for i in range(width)],
        *[F.stddev_pop(F.col("stats")[i]).alias(f"s{i}") for i in range(width)]).first()
    rng = np.random.default_rng(seed)
    model = KernelModel(
        np.array([moments[f"m{i}"] or 0.0 for i in range(width)]),
        np.array([moments[f"s{i}"] or 1.0 for i in range(width)]) + 1e-6,
        rng.normal(0.0, 1.0 / np.sqrt(width), (width, features)),
        rng.uniform(0.0, 2.0 * np.pi, features),
        np.zeros(features + 1), np.array([0.0, 1.0]), np.array([0.5, 0.5]))
    if not moments["n"]:
        return model

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gram, target = np.zeros((features + 1,) * 2), np.zeros(features + 1)
        for batch in batches:
            if len(batch):
                z = model.features(np.stack(batch["stats"].to_numpy()))
                gram += z.T @ z
                target += z.T @ batch["label"].to_numpy(float)
        yield pd.DataFrame({"gram": [gram.tobytes()], "target": [target.tobytes()]})

    parts = rows.where("not calibrate").mapInPandas(sums, "gram binary, target binary").collect()
    gram = sum(np.frombuffer(p.gram).reshape(features + 1, -1) for p in parts)
    target = sum(np.frombuffer(p.target) for p in parts)
    ridge = penalty * max(gram[-1, -1], 1.0) * np.eye(features + 1)
    ridge[-1, -1] = 1e-9
    model.weights = np.linalg.solve(gram + ridge, target)

    ridge_score = F.pandas_udf(_ridge_scores(model), "double")
    binned = (rows.where("calibrate").select("label", ridge_score("stats").alias("score"))
              .groupBy(F.round(F.col("score") * bins).alias("bin"))
              .agg(F.avg("score").alias("score"), F.sum("label").alias("positives"),
                   F.count(F.lit(1)).alias("total")).orderBy("bin").toPandas())
    model.knots, model.levels = isotonic(*(binned[c].to_numpy(float)
                                           for c in ("score", "positives", "total")))
    return model


def _ridge_scores(model: KernelModel):
    def ridge(stats: pd.Series) -> pd.Series:
        return pd.Series(model.ridge(np.stack(stats.to_numpy()))) if len(stats) else pd.Series([], dtype=float)
    ridge.__annotations__ = {"stats": pd.Series, "return": pd.Series}
    return ridge


def quality_score(model: KernelModel, column: str = "text") -> Column:
    """Score in [0, 1] of a text column (NULL counts as the empty text)."""

    def score(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype=float)
        return pd.Series(model.score(np.array([text_statistics(text) for text in texts])))

    score.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    return F.pandas_udf(score, "double")(text_bytes(column))


def held_out(parts: int, part: int) -> Column:
    """Whether crc32 of the id as text leaves remainder ``part``; NULL ids: no."""
    return F.coalesce(F.crc32(F.col(ID).cast("string")) % parts == part, F.lit(False))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels."""
    docs = read_corpus(spark, folder)
    model = fit_quality(docs, read_corpus(spark, folder, "labels"), ~held_out(3, 1))
    return (docs.select(ID, held_out(3, 1).alias("held_out"), quality_score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents whose quality score is at least 0.5, unchanged."""
    model = fit_quality(read_corpus(spark, folder), read_corpus(spark, folder, "labels"))
    return docs.where(quality_score(model) >= 0.5)
