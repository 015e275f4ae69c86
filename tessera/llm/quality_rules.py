"""Readable quality rules learned from labelled documents.

Sequential covering learns a decision list: a rule is a conjunction of
thresholds on text statistics, grown on two thirds of the labelled sample
and pruned on the rest; documents it covers are set aside and the next rule
is learned on what remains.  The list becomes one ordered Spark ``when``
expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import ID, labelled_sample, materialise, read_corpus, text_bytes, window_hashes, word_hashes
from tessera.llm.quality_kernel import STATISTICS, text_statistics

BASE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_NO_SYMBOLS = bytes(set(range(256)) - set(b"#*$%&|<>"))
_INSIDE = bytes([*b" \t\n\v\f\r", *range(128, 192)])  # white space, and all but a character's first byte


def _repeated_words(words: np.ndarray, windows: np.ndarray, width: int) -> int:
    """Words that lie in windows which occur at least twice."""
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    if len(counts) == len(windows):
        return 0
    repeated = counts[which] > 1
    covered = np.zeros(len(words), bool)
    for k in range(width):
        covered[k:k + len(repeated)] |= repeated
    return int(covered.sum())


def _measure(texts: pd.Series) -> pd.Series:
    texts, rows = texts.tolist(), []
    hashes, bounds = word_hashes(texts)
    windows = window_hashes(hashes, 5)
    for text, start, end in zip(texts, bounds.tolist(), bounds[1:].tolist()):
        lines = [line for line in text.split(b"\n") if line.strip()]
        rows.append([end - start, len(text.translate(None, _INSIDE)), len(text.translate(None, _NO_SYMBOLS)),
                     len(lines) - len(set(lines)),
                     _repeated_words(hashes[start:end], windows[start:max(start, end - 4)], 5),
                     *text_statistics(text)])
    return pd.Series(rows, dtype=object)


_measure.__annotations__ = {"texts": pd.Series, "return": pd.Series}


def measures() -> Column:
    """The ``BASE`` counts and then the ``STATISTICS`` of ``text``, as one array."""
    return F.pandas_udf(_measure, "array<double>")(text_bytes())


@dataclass(frozen=True)
class Rule:
    """All of ``conditions`` (statistic, sign, threshold) hold: low quality."""

    conditions: tuple[tuple[int, int, float], ...]

    def covers(self, rows: np.ndarray) -> np.ndarray:
        hit = np.ones(len(rows), bool)
        for column, sign, threshold in self.conditions:
            hit &= sign * rows[:, column] >= sign * threshold
        return hit

    def expression(self, statistics: str) -> Column:
        parts = [F.col(statistics)[column] >= threshold if sign > 0 else F.col(statistics)[column] <= threshold
                 for column, sign, threshold in self.conditions]
        whole = parts[0]
        for part in parts[1:]:
            whole &= part
        return whole

    def __str__(self) -> str:
        return " and ".join(f"{STATISTICS[c]} {'>=' if s > 0 else '<='} {t:.4g}" for c, s, t in self.conditions)


def _grow(rows: np.ndarray, bad: np.ndarray, longest: int) -> Rule:
    """Add the threshold with the largest information gain until the rule is pure."""
    rule, inside = Rule(()), np.ones(len(rows), bool)
    while len(rule.conditions) < longest and not bad[inside].all():
        before, best, gain = np.log2(bad[inside].mean()), None, 0.0
        for column in range(rows.shape[1]):
            values = rows[inside, column]
            for threshold in np.unique(np.quantile(values, np.linspace(0.01, 0.99, 50))):
                for sign in (1, -1):
                    hit = sign * values >= sign * threshold
                    found = bad[inside][hit].sum()
                    value = found * (np.log2(found / hit.sum()) - before) if found else 0.0
                    if value > gain + 1e-9:
                        best, gain = (column, sign, float(threshold)), value
        if best is None:
            break
        rule = Rule((*rule.conditions, best))
        inside = rule.covers(rows)
    return rule


def _worth(rule: Rule, rows: np.ndarray, bad: np.ndarray) -> float:
    hit = rule.covers(rows)
    return (bad[hit].sum() - (~bad[hit]).sum()) / (hit.sum() + 1.0)


def learn_rules(rows: np.ndarray, bad: np.ndarray, *, most: int = 12, longest: int = 4,
                precision: float = 0.9) -> list[Rule]:
    """A decision list for the low-quality class; every third row prunes."""
    prune = np.arange(len(rows)) % 3 == 2
    rules: list[Rule] = []
    left = np.ones(len(rows), bool)
    while len(rules) < most and bad[left & ~prune].sum() >= 3:
        grow = left & ~prune
        rule = _grow(rows[grow], bad[grow], longest)
        if not rule.conditions:
            break
        shorter = [Rule(rule.conditions[:k]) for k in range(len(rule.conditions), 0, -1)]
        rule = max(shorter, key=lambda r: _worth(r, rows[left & prune], bad[left & prune]))
        hit = rule.covers(rows) & left
        if bad[hit].mean() < precision:
            break
        rules.append(rule)
        left &= ~hit
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> list[Rule]:
    """Learn from at most ``sample`` labelled documents; no labels give no rules."""
    chosen = labelled_sample(docs, labels, "quality", F.lit(True), sample).select(
        ID, "label", F.col("data").cast("string").alias("text"))
    found = materialise(chosen.select(ID, "label", measures().alias("m")), "rule-sample").orderBy(ID).toPandas()
    if not len(found):
        return []
    return learn_rules(np.stack(found["m"].to_numpy())[:, len(BASE):], found["label"].to_numpy() == 0)


def verdict(rules: list[Rule], statistics: str) -> Column:
    """The decision list as one conditional expression: true keeps a text."""
    if not rules:
        return F.lit(True)
    chain = F.when(rules[0].expression(statistics), F.lit(False))
    for rule in rules[1:]:
        chain = chain.when(rule.expression(statistics), F.lit(False))
    return chain.otherwise(F.lit(True))


def quality_verdicts(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Counts, base check and verdict of every document; NULL is the empty text.

    The base check fails texts of fewer than ten words, and texts where more
    than a fifth of the words lie in repeated five-word windows.
    """
    rows = docs.select(ID, measures().alias("m"))
    rows = rows.select(ID, *[F.col("m")[i].cast("long").alias(name) for i, name in enumerate(BASE)],
                       F.slice("m", len(BASE) + 1, len(STATISTICS)).alias("statistics"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return rows.select(ID, *BASE, failed.alias("base_failed"), (~failed & verdict(rules, "statistics")).alias("kept"))


def rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Apply rules learned from the labels to every document."""
    docs = read_corpus(spark, folder)
    return quality_verdicts(docs, fit_rules(docs, read_corpus(spark, folder, "labels")))
