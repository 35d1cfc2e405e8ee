"""Text quality as a generalised additive model with pairwise interactions.

Cyclic boosting visits one feature after the other and fits a shallow tree on its bins to what is
still unexplained; the trees of a feature add up to one lookup table. Then pairs of features get
small tables in the same way. A score is the sum of the bins' entries, so it can be read and
explained entry by entry. Spark computes the features and scores; only a bounded sample of
labelled rows is gathered to fit the tables.
"""

from __future__ import annotations

import math
import operator
from collections import Counter
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberlens.llm.rows import add_columns

FEATURES = [
    "log_words", "word_length", "upper_words", "plain_words", "marks", "commas", "ends", "digits", "repeats", "distinct",
    "top_word", "line_words", "repeated_lines",
]
MARKS = "|#$%&*~^=<>{}[]\\/@_+!"
SAMPLE = 20_000


def features(text: str) -> list[float]:
    """Shares of odd and plain forms in a text; all zero for one without words."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    n, chars = len(words), len(text)
    lines = [line for line in text.split("\n") if line]
    counts = Counter(words)
    return [
        math.log(n),
        min(40.0, (chars - n) / n),
        sum(map(str.isupper, words)) / n,
        sum(map(str.isalpha, words)) / n,
        sum(map(text.count, MARKS)) / n,
        text.count(",") / n,
        text.count(".") / n,
        sum(map(text.count, "0123456789")) / n,
        sum(map(operator.eq, words, words[1:])) / n,
        len(counts) / n,
        max(counts.values()) / n,
        math.log(n / max(1, len(lines))),
        1 - len(set(lines)) / max(1, len(lines)),
    ]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AdditiveModel:
    """Bin edges per feature, a table per feature and one per pair of features."""

    edges: list[np.ndarray]
    intercept: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pair_edges: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
        return [np.searchsorted(e, x[:, i], side="right") for i, e in enumerate(edges)]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(x), self.intercept)
        for table, at in zip(self.tables, self.bins(x, self.edges)):
            total += table[at]
        coarse = self.bins(x, self.pair_edges)
        for (i, j), table in self.pairs.items():
            total += table[coarse[i], coarse[j]]
        return sigmoid(total)


def shallow_tree(gradient: np.ndarray, weight: np.ndarray, leaves: int = 3, ridge: float = 5.0) -> np.ndarray:
    """The value of each bin in a tree that cuts the ordered bins into up to ``leaves`` ranges."""
    g, h = np.concatenate([[0], np.cumsum(gradient)]), np.concatenate([[0], np.cumsum(weight)])
    gain = lambda a, b: (g[b] - g[a]) ** 2 / (h[b] - h[a] + ridge)
    cuts = [0, len(gradient)]
    for _ in range(leaves - 1):
        best = max(
            ((float(gains.max()), a + 1 + int(gains.argmax())) for a, b in zip(cuts, cuts[1:]) if b - a > 1
             for m in [np.arange(a + 1, b)] for gains in [gain(a, m) + gain(m, b) - gain(a, b)]),
            default=(0.0, 0),
        )
        if best[0] <= 1e-9:
            break
        cuts = sorted([*cuts, best[1]])
    out = np.empty(len(gradient))
    for a, b in zip(cuts, cuts[1:]):
        out[a:b] = (g[b] - g[a]) / (h[b] - h[a] + ridge)
    return out


def crossed_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The value of each cell in the best tree that cuts the rows once and then the columns of both sides."""
    best, kept = -1.0, np.zeros_like(gradient)
    for cut in range(1, max(2, len(gradient))):
        step, gain = np.zeros_like(gradient), 0.0
        for side in (slice(0, cut), slice(cut, None)):
            g, h = gradient[side].sum(axis=0), weight[side].sum(axis=0)
            step[side] = values = shallow_tree(g, h, leaves=2)
            gain += float((g * values).sum())
        if gain > best:
            best, kept = gain, step
    return kept


def edges_of(x: np.ndarray, bins: int) -> list[np.ndarray]:
    return [np.unique(np.quantile(column, np.arange(1, bins) / bins)) for column in x.T]


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.15, max_pairs: int = 6) -> AdditiveModel:
    """Fit the tables to rows of features and labels 0 or 1; without both labels the score is their smoothed share."""
    model = AdditiveModel(edges_of(x, 48), pair_edges=edges_of(x, 8)) if len(x) else AdditiveModel([np.empty(0)] * len(FEATURES), pair_edges=[np.empty(0)] * len(FEATURES))
    share = (y.sum() + 0.5) / (len(y) + 1)
    model.intercept = float(np.log(share / (1 - share)))
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    if len(np.unique(y)) < 2:
        return model
    total, at, coarse = np.full(len(x), model.intercept), model.bins(x, model.edges), model.bins(x, model.pair_edges)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = sigmoid(total)
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for table, b in zip(model.tables, at):
            g, h = slopes()
            step = rate * shallow_tree(np.bincount(b, g, len(table)), np.bincount(b, h, len(table)))
            table += step
            total += step[b]

    def grid(i: int, j: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        g, h = slopes()
        shape = len(model.pair_edges[i]) + 1, len(model.pair_edges[j]) + 1
        cell = coarse[i] * shape[1] + coarse[j]
        size = shape[0] * shape[1]
        return np.bincount(cell, g, size).reshape(shape), np.bincount(cell, h, size).reshape(shape), cell

    def unexplained(pair: tuple[int, int]) -> float:
        g, h, _ = grid(*pair)
        return float((g**2 / (h + 5.0)).sum())

    chosen = sorted(combinations(range(x.shape[1]), 2), key=unexplained, reverse=True)[:max_pairs]
    for pair in chosen:
        model.pairs[pair] = np.zeros([len(model.pair_edges[k]) + 1 for k in pair])
    for _ in range(rounds // 3):
        for pair, table in model.pairs.items():
            g, h, cell = grid(*pair)
            step = crossed_tree(g, h)
            table += rate * step
            total += (rate * step).ravel()[cell]
    return model


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample: int = SAMPLE) -> AdditiveModel:
    """Fit a model to at most ``sample`` labelled documents, drawn by a hash of their ids.

    Rows with a null id or label are left out; a document without text has features of its own.
    """
    drawn = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("_label")).dropna().dropDuplicates(["_id"])
    drawn = drawn.orderBy(F.xxhash64("_id"), "_id").limit(sample)
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    rows = texts.join(F.broadcast(drawn), "_id")  # ``sample`` rows of two numbers at most
    fields = [T.StructField("_features", T.ArrayType(T.DoubleType()))]
    found = add_columns(rows, "_text", fields, lambda: lambda batch: [[features(t) for t in batch]]).select("_id", "_label", "_features")
    data = found.orderBy("_id", F.hash("_features")).limit(2 * sample).toPandas()
    x = np.array(data["_features"].tolist(), dtype=float).reshape(-1, len(FEATURES))
    return fit(x, data["_label"].to_numpy(dtype=float))


def add_scores(df: DataFrame, model: AdditiveModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``df`` with the probability of label 1 for each whole text; null texts are scored as empty ones."""

    def start():
        return lambda texts: [model.score(np.array([features(t) for t in texts]).reshape(-1, len(FEATURES)))]

    return add_columns(df, text_col, [T.StructField(score_col, T.DoubleType())], start)
