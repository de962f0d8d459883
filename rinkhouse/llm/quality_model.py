"""Text quality learned from trusted good documents and unlabelled web text.

Positive-unlabelled learning: only documents labelled good are trusted.  With a
class prior (the share of good documents), the loss on bad documents is
estimated as the loss of calling everything bad, less the part of it that good
documents cause.  A real loss can't be negative, so once that estimate is, the model
fits the good documents at hand and not goodness; steps that lead there are cut
back.  For the logistic loss the risk is convex and a few Newton steps over the whole
corpus suffice, each a pass over a small stored feature table.
"""

from __future__ import annotations

import warnings
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkhouse.llm.common import map_rows, map_texts, stored
from rinkhouse.llm.text_rules import SYMBOLS

FEATURES = ("bias", "short", "capitals", "symbols", "bars", "exclamations", "digits", "marks", "repeated_next", "repeated_words",
            "repeated_lines", "word_length", "any_symbols", "any_bars", "many_capitals", "many_repeats")
STEPS = 25
PENALTY = 1e-3


def features(text: bytes) -> list[float]:
    """Shares between 0 and 1 that describe the surface of a text; an empty text has only ``bias`` and ``short``."""
    by_byte = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    n, letters = len(words), int(by_byte[65:91].sum() + by_byte[97:123].sum() + by_byte[192:].sum())
    if not n:
        return [1.0, 1.0] + [0.0] * (len(FEATURES) - 2)
    lines = [line for line in text.split(b"\n") if line.strip()]
    share = lambda x, of: min(1.0, float(x) / max(1, of))
    capitals = share(by_byte[65:91].sum(), letters)
    symbols, bars = share(by_byte[list(SYMBOLS)].sum() - by_byte[124], 3 * n), share(by_byte[124], n)
    next_same = share(sum(map(eq, words, words[1:])), n)
    repeated = 1 - len(set(words)) / n
    return [1.0, float(np.exp(-n / 10)), capitals, symbols, bars, share(by_byte[33], 2 * n), share(by_byte[48:58].sum(), letters),
            share(by_byte[[44, 46, 58, 59, 63]].sum(), n), next_same, repeated * min(1.0, 20 / n ** 0.5), share(len(lines) - len(set(lines)), len(lines)),
            min(1.0, letters / n / 20), min(1.0, 20 * symbols), min(1.0, 10 * bars), max(0.0, min(1.0, 3 * capitals - 1)), min(1.0, 5 * next_same)]


def _risk(weights: np.ndarray, x: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Sums of the loss of calling rows bad: over good rows, and over all with gradient and curvature, flattened."""
    g = x @ weights
    p, bad = 1 / (1 + np.exp(-g)), np.logaddexp(0, g)
    return np.concatenate([[len(x), good.sum(), bad[good].sum(), bad.sum()], x.T @ p, (x.T @ (x * (p * (1 - p))[:, None])).ravel()])


def _total(table: DataFrame, weights: np.ndarray) -> np.ndarray:
    """``_risk`` summed over all rows: one partial sum for each chunk, added by position."""
    def run(cols: dict[str, list]) -> dict[str, list]:
        sums = _risk(weights, np.array(cols["x"]), np.array(cols["good"], bool))
        return {"sums": [sums.tolist()] + [None] * (len(cols["x"]) - 1)}
    size = 4 + len(weights) + len(weights) ** 2
    good = F.coalesce(F.col("__label") > 0, F.lit(False)).alias("good")
    sums = map_rows(table.select("x", good), run, "sums array<double>").where("sums is not null")
    row = sums.agg(*[F.sum(F.col("sums")[i]) for i in range(size)]).first()
    return np.array([v or 0.0 for v in row])


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> np.ndarray:
    """Weights from the good documents of ``labels``, all of ``docs`` as unlabelled text, and the labels' share of good ones.

    Rows of ``labels`` without a key or label are ignored, and the best label of
    a repeated key counts.  Without good documents every text scores one half.
    """
    marked = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(key).agg(F.max(label).alias("__label"))
    table = stored(map_texts(docs, lambda texts: {"x": [features(t) for t in texts]}, "x array<double>", key=key, text=text, as_bytes=True)
                   .join(marked, key, "left").select("x", "__label"), "quality_features")
    known = table.where("__label is not null")
    size = len(FEATURES)
    row = known.agg(F.avg(F.col("__label").cast("double")),
                    *[F.avg(F.when(F.col("__label") > 0, F.col("x")[i])) for i in range(size)]).first()
    weights = np.zeros(size)
    if row[1] is None:
        return weights
    prior, good = min(float(row[0]), 0.99), np.array(row[1:], float)
    penalty = PENALTY * np.eye(size)

    def state(w: np.ndarray):
        """The risk, its slope and curvature, and its part for bad documents."""
        sums = _total(table, w)
        unlabelled, on_bad = sums[3:] / sums[0], sums[3] / sums[0] - prior * sums[2] / sums[1]
        # loss of good texts called bad = loss of good texts called good + score; the penalty keeps weights finite
        value = unlabelled[0] - prior * good @ w + w @ penalty @ w / 2
        return value, unlabelled[1:1 + size] - prior * good + penalty @ w, unlabelled[1 + size:].reshape(size, size) + penalty, on_bad

    value, slope, curve, _ = state(weights)
    for _ in range(STEPS):
        step = -np.linalg.solve(curve, slope)
        if -slope @ step < 1e-7:
            break
        rate, cut_back = 1.0, False
        while rate > 1e-3:
            new = state(weights + rate * step)
            if new[3] >= 0 and new[0] <= value + 1e-4 * rate * slope @ step:
                break
            cut_back |= new[3] < 0
            rate /= 2
        else:
            break
        weights = weights + rate * step
        value, slope, curve, _ = new
        if cut_back:  # beyond this, only the good documents at hand would be fitted better
            break
    else:
        warnings.warn(f"the quality model still moved after {STEPS} steps")
    return weights


def score(docs: DataFrame, weights: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, score)``: the estimated chance that a document is good.  Null texts score as empty ones."""
    def run(texts: list[bytes]) -> dict[str, list]:
        return {"score": (1 / (1 + np.exp(-np.array([features(t) for t in texts]) @ weights))).tolist()}
    return map_texts(docs, run, "score double", key=key, text=text, as_bytes=True)


def keep_good(docs: DataFrame, weights: np.ndarray, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, unchanged."""
    own = docs.withColumn("__row", F.struct(*[F.col(f"`{c}`") for c in docs.columns]))
    return score(own, weights, key="__row").where(F.col("score") >= threshold).select("__row.*")
