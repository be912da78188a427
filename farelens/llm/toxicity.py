"""Toxicity scores from confirmed toxic examples and unlabelled text.

Clean labels are never used. Several linear classifiers are trained in parallel tasks, each
on the confirmed examples and its own share of unlabelled texts, by the non-negative
positive-unlabelled risk: the unlabelled texts count as clean, the part that the toxic
share ``prior`` must contribute to that is taken off again, and where the rest would fall
below zero (overfitting) the step is taken back. The mean of their weights scores texts.

A text is described by the letter sequences of its words, so an insult is recognised with
endings it was never seen with. How often a word occurs and how long the text is do not
matter, so one insult counts the same in a long text.

Defined cases: null and empty texts get the score of a text without any known sequence;
without confirmed examples all scores are 0; examples whose document is missing are unused;
repeated rows get equal scores. Labels that only confirm do not tell how common toxic texts
are, so ``prior`` does.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Length of the letter sequences; shorter words count whole.
LETTERS = 5
#: The fit uses about this many confirmed and unlabelled texts, picked by a hash of their id.
CONFIRMED, UNLABELLED, MODELS = 2400, 9600, 4
#: A sequence is used if confirmed texts have it more often than others by so many standard errors.
LEAST_ERRORS = 3.5
STEPS, RATE, DECAY = 400, 0.5, 1e-4
TOXIC_AT = 0.7
#: The share of toxic texts where neither the caller nor the labels tell it.
USUAL_PRIOR = 0.05

WORD = re.compile(r"[^\W\d_]+")


def sequences(word: str) -> list[str]:
    return [word[k : k + LETTERS] for k in range(max(1, len(word) - LETTERS + 1))]


def excess(k: int, n: int, others: int, m: int) -> float:
    """By how many standard errors ``k`` of ``n`` is a larger share than ``others`` of ``m``."""
    share = (k + others + 1) / (n + m + 2)
    return (k / n - others / m) / (share * (1 - share) * (1 / n + 1 / m)) ** 0.5


def fit(confirmed: np.ndarray, unlabelled: np.ndarray, prior: float) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic classifier under the non-negative risk.

    Both inputs have a row for each text and a 0/1 column for each feature.
    """
    weights, bias = np.zeros(confirmed.shape[1]), float(np.log(prior / (1 - prior)))
    speed = np.zeros(len(weights) + 1)
    n, m = len(confirmed), len(unlabelled)
    for _ in range(STEPS):
        a, b = confirmed @ weights + bias, unlabelled @ weights + bias
        p, q = 1 / (1 + np.exp(-a)), 1 / (1 + np.exp(-b))
        clean_risk = np.logaddexp(0, b).mean() - prior * np.logaddexp(0, a).mean()
        toward_clean = np.append(q @ unlabelled / m - prior * (p @ confirmed) / n, q.mean() - prior * p.mean())
        if clean_risk < 0:
            step = -toward_clean
        else:
            step = prior * np.append((p - 1) @ confirmed / n, (p - 1).mean()) + toward_clean
        step[:-1] += DECAY * weights
        speed = 0.9 * speed + 0.1 * step**2
        step = RATE * 0.1 * step / (np.sqrt(speed) + 1e-3)
        weights, bias = weights - step[:-1], bias - step[-1]
    return weights, bias


def _train(prior: float):
    def train(examples: pa.Table) -> pa.Table:
        texts = [{s for w in set(WORD.findall(t.lower())) for s in sequences(w)} for t in examples["text"].to_pylist()]
        toxic = examples["toxic"].to_numpy(zero_copy_only=False).astype(bool)
        n, m = toxic.sum(), (~toxic).sum()
        if not n or not m:
            return pa.table({"sequence": pa.array([], pa.string()), "weight": pa.array([], pa.float64())})
        inside, outside = Counter(), Counter()
        for found, bad in zip(texts, toxic):
            (inside if bad else outside).update(found)
        chosen = sorted(s for s, k in inside.items() if excess(k, n, outside[s], m) >= LEAST_ERRORS)
        place = {s: k for k, s in enumerate(chosen)}
        x = np.zeros((len(texts), len(chosen)), np.float32)
        for row, found in zip(x, texts):
            row[[place[s] for s in found if s in place]] = 1
        weights, bias = fit(x[toxic], x[~toxic], prior)
        return pa.table({"sequence": [*chosen, ""], "weight": [*weights.tolist(), bias]})

    return train


@dataclass
class ToxicityModel:
    """Weights of letter sequences; the empty sequence holds the bias."""

    weights: dict[str, float]
    known: dict[str, tuple[str, ...]] = field(default_factory=dict, repr=False)

    def score(self, text: str | None) -> float:
        if not self.weights:
            return 0.0
        found: set[str] = set()
        for word in set(WORD.findall((text or "").lower())):
            hits = self.known.get(word)
            if hits is None:
                if len(self.known) > 500_000:
                    self.known.clear()
                hits = self.known[word] = tuple(s for s in sequences(word) if s in self.weights)
            found.update(hits)
        total = self.weights[""] + sum(self.weights[s] for s in sorted(found))
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))

    def __reduce__(self):
        return ToxicityModel, (self.weights,)

    def column(self, text: Column) -> Column:
        """The score of a text column."""
        shared = self

        @F.pandas_udf("double")
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield texts.map(shared.score).astype(float)

        return score(F.coalesce(text, F.lit("")))


def train_toxicity(docs: DataFrame, labels: DataFrame, prior: float | None = None) -> ToxicityModel:
    """Train on ``docs (doc_id, text)`` and ``labels (doc_id, toxic)``; ``toxic`` = 1 confirms.

    ``prior`` is the share of toxic texts among all; by default it is read from labels of both kinds.
    The unlabelled texts are a plain sample of ``docs``, whatever their labels say.
    """
    toxic = F.coalesce(F.col("toxic") == 1, F.lit(False))
    known = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max(toxic).alias("toxic"))
    n, confirmed = known.agg(F.count(F.lit(1)), F.count_if("toxic")).first()
    if not confirmed:
        return ToxicityModel({})
    prior = prior or (confirmed / n if confirmed < n else USUAL_PRIOR)
    pick = F.pmod(F.xxhash64("doc_id", F.lit("pick")), F.lit(1_000_000)) / 1_000_000
    own = F.pmod(F.xxhash64("doc_id", F.lit("model")), F.lit(MODELS)).cast("int")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # The sample is small by its own bound, whatever the size of the tables.
    chosen = known.where(F.col("toxic") & (pick < CONFIRMED / confirmed)).select("doc_id")
    every = F.explode(F.array([F.lit(k) for k in range(MODELS)]))
    examples = texts.join(F.broadcast(chosen), "doc_id").select("text", F.lit(True).alias("toxic"), every.alias("model"))
    others = texts.where(pick < UNLABELLED / max(1, docs.count())).select("text", F.lit(False).alias("toxic"), own.alias("model"))
    trained = examples.unionByName(others).groupBy("model").applyInArrow(_train(prior), "sequence string, weight double")
    weights = trained.groupBy("sequence").agg((F.sum("weight") / MODELS).alias("weight")).toPandas()
    return ToxicityModel(dict(zip(weights["sequence"], weights["weight"])))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: a third of all documents."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def train_on_folder(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train on the labels of ``data_dir`` that are not held out."""
    labels = docs.sparkSession.read.parquet(f"{data_dir}/labels.parquet")
    seen = ~held_out(F.col("doc_id"))
    return train_toxicity(docs.where(seen), labels.where(seen))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; ``predicted`` is 1 from a score of 0.7."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), train_on_folder(docs, data_dir).column(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_AT).cast("int"))
