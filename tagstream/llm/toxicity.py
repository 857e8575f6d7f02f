"""Score texts for toxicity with a factorization machine over hashed terms.

Single words often harm no one, while an insult beside the name of a group does. A
factorization machine learns such pairs: every term has a weight and a short vector, and
the product of two terms' vectors counts when both occur.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tagstream.sources.files import materialize

BUCKETS = 1 << 20
_WORD = re.compile(r"[^\W\d_]{3,}")
#: Word starts of these lengths are terms too, so that inflected forms share what is learned.
STARTS = (4, 5)


class Terms:
    """Reads the distinct term buckets of a text: its words and word starts.

    With ``chosen`` (sorted), gives positions in it and leaves out all other terms. Words met
    before are remembered, up to a fixed number.
    """

    def __init__(self, chosen: np.ndarray | None = None, remember: int = 1 << 17):
        self.place = None if chosen is None else {int(b): i for i, b in enumerate(chosen)}
        self.seen, self.remember = {}, remember

    def of_word(self, word: str) -> tuple:
        terms = [word + "$", *(word[:n] for n in STARTS if len(word) >= n)]
        found = (crc32(term.encode("utf-8", "surrogatepass")) % BUCKETS for term in terms)
        return tuple(found if self.place is None else (self.place[b] for b in found if b in self.place))

    def __call__(self, text: str) -> np.ndarray:
        seen, found = self.seen, set()
        if len(seen) >= self.remember:
            seen.clear()
        for word in set(_WORD.findall(text.lower())):
            terms = seen.get(word)
            if terms is None:
                terms = seen[word] = self.of_word(word)
            if terms:
                found.update(terms)
        return np.array(sorted(found), np.int64)


@dataclass
class FactorizationMachine:
    """Chosen buckets (sorted), their weights and vectors, and the constant term."""

    buckets: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    constant: float

    def probability(self, at: np.ndarray) -> float:
        """Probability of the label for a text with the terms at these positions of ``buckets``."""
        v = self.vectors[at]
        pairs = 0.5 * float((v.sum(axis=0) ** 2 - (v**2).sum(axis=0)).sum())
        logit = self.constant + float(self.weights[at].sum()) + pairs
        return float(1 / (1 + np.exp(-np.clip(logit, -50, 50))))


def _telling_terms(sample: DataFrame, beside: np.ndarray | None, bar: float, most: int) -> np.ndarray:
    """Buckets that occur in more toxic texts than chance explains, by at least ``bar`` deviations.

    With ``beside``, only texts with one of those buckets count, so that terms show which are
    harmless by themselves.
    """

    def count(batches):
        terms, totals, texts = Terms(), np.zeros((2, BUCKETS), np.int64), np.zeros(2, np.int64)
        near = np.zeros(BUCKETS, bool)
        near[beside if beside is not None else slice(None)] = True
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                found = terms(text)
                if near[found].any():
                    totals[toxic, found] += 1
                    texts[toxic] += 1
        at = np.flatnonzero(totals.sum(axis=0))
        yield pd.DataFrame({"bucket": [-1, *at], "clean": [texts[0], *totals[0, at]], "toxic": [texts[1], *totals[1, at]]})

    counts = sample.mapInPandas(count, "bucket int, clean long, toxic long").groupBy("bucket")
    counts = materialize(counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    texts = counts.where("bucket = -1").first()
    if texts is None or not texts["toxic"]:
        return np.empty(0, np.int64)
    expected = (F.col("clean") + F.col("toxic")) * (texts["toxic"] / (texts["clean"] + texts["toxic"]))
    surprise = (F.col("toxic") - expected - 0.5) / F.sqrt(expected)
    best = counts.where("bucket >= 0 AND clean + toxic >= 3").where(surprise > bar).orderBy(surprise.desc(), "bucket")
    return np.sort(np.array([r["bucket"] for r in best.limit(most).collect()], np.int64))


def fit_toxicity(
    labelled: DataFrame, max_rows: int = 20_000, max_terms: int = 2_048, rank: int = 4, steps: int = 300
) -> FactorizationMachine:
    """Learn from ``labelled``: ``text`` and ``toxic`` (0 or 1), at most about ``max_rows`` rows.

    Executors count in how many texts of each label a bucket occurs. Kept are buckets that tell
    the labels apart by themselves, and those that do so in texts with one of the first kind: the
    other halves of harmful pairs. Only the kept terms of each sampled text reach the driver, which
    fits the machine. Rows with a null text or label are ignored; without both labels every text
    gets the observed share.
    """
    known = labelled.where("text IS NOT NULL AND toxic IS NOT NULL").select("text", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, max_rows / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30)))
    alone = _telling_terms(sample, None, 5, max_terms // 2)
    buckets = np.union1d(alone, _telling_terms(sample, alone, 1.5, max_terms // 2)) if len(alone) else alone

    def keep(batches):
        terms = Terms(buckets)
        for batch in batches:
            yield pd.DataFrame({"terms": [terms(t) for t in batch["text"]], "toxic": batch["toxic"]})

    rows = sample.mapInPandas(keep, "terms array<int>, toxic int").toPandas()
    return _descend(buckets, list(rows["terms"]), rows["toxic"].to_numpy(float), rank, steps)


def _descend(buckets: np.ndarray, rows: list, label: np.ndarray, rank: int, steps: int) -> FactorizationMachine:
    """Fit by full-batch Adam with a small penalty on weights and vectors."""
    start = np.log((label.sum() + 0.5) / (len(label) - label.sum() + 0.5)) if len(label) else 0.0
    n = len(buckets)
    theta = np.zeros((n, 1 + rank))
    theta[:, 1:] = np.random.default_rng(7).normal(0, 0.05, (n, rank))
    if n and 0 < label.sum() < len(label):
        row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        col = np.concatenate(rows).astype(np.int64)
        mean, spread, constant = np.zeros_like(theta), np.zeros_like(theta), start
        for step in range(1, steps + 1):
            x = theta[col]
            total = np.stack([np.bincount(row, x[:, k], len(rows)) for k in range(1 + rank)], 1)
            square = np.bincount(row, (x[:, 1:] ** 2).sum(axis=1), len(rows))
            logit = constant + total[:, 0] + 0.5 * ((total[:, 1:] ** 2).sum(axis=1) - square)
            error = (1 / (1 + np.exp(-np.clip(logit, -50, 50))) - label) / len(rows)
            pull = np.hstack([np.ones((len(col), 1)), total[row, 1:] - x[:, 1:]]) * error[row, None]
            slope = np.stack([np.bincount(col, pull[:, k], n) for k in range(1 + rank)], 1) + 1e-6 * theta
            mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
            theta -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-9)
            constant -= error.sum()
        start = constant
    return FactorizationMachine(buckets, theta[:, 0], theta[:, 1:], float(start))


def score_toxicity(docs: DataFrame, model: FactorizationMachine, column: str = "toxicity") -> DataFrame:
    """``docs`` with the probability, 0 to 1, that each whole text is toxic.

    Null and empty texts have no terms and get the model's constant. Equal texts get equal
    scores. A column of that name is replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        terms = Terms(held.value.buckets)
        for texts in batches:
            yield pd.Series([held.value.probability(terms(t or "")) for t in texts], dtype="float64")

    return docs.withColumn(column, score("text"))
