"""Toxic documents by a linear classifier over character n-grams.

Features say which n-grams occur in a document. They are scaled by naive Bayes
log-count ratios, which are counted over all labelled documents; a logistic
regression then weighs the scaled features on a bounded sample of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import grams
from shelfcast.llm.shared import in_batches, rows_with_labels, sampled

GRAM_BYTES = 5
BUCKET_BITS = 20
BUCKET_MASK = (1 << BUCKET_BITS) - 1
#: Most labelled documents, per label, that the regression is fitted on.
SAMPLE_ROWS = 4000
#: To take part, a feature's log-count ratio must be this large, either way, and so many times its standard error.
LEAST_RATIO = 1.0
LEAST_ERRORS = 4.0
PENALTY = 1e-4
STEPS = 200


@dataclass(frozen=True)
class Model:
    """One weight per bucket, most of them 0, and the score of a document without any known n-gram."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pd.Series) -> np.ndarray:
        """For each text the probability, 0 to 1, that it is toxic."""
        known = self.weights != 0
        owners, buckets = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for piece in grams.pieces(texts, GRAM_BYTES, BUCKET_BITS):
            at = np.flatnonzero(known[piece.buckets])
            part = np.searchsorted(piece.starts, at, "right") - 1
            inside = at < piece.stops[part]  # n-grams that reach into the next text don't count
            owners.append(piece.owners[part[inside]])
            buckets.append(piece.buckets[at[inside]])
        # An n-gram counts once for a text, however often it occurs there.
        own = grams.distinct((np.concatenate(owners) << BUCKET_BITS) | np.concatenate(buckets))
        total = np.bincount(own >> BUCKET_BITS, self.weights[own & BUCKET_MASK], len(texts))
        return _sigmoid(total + self.bias)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _document_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many documents of either label each bucket occurs, for all rows of the task."""
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    for batch in batches:
        labels = batch["toxic"].to_numpy()
        for own in grams.memberships(batch["text"], GRAM_BYTES, BUCKET_BITS):
            np.add.at(counts, (labels[own >> BUCKET_BITS], own & BUCKET_MASK), 1)
    used = np.flatnonzero(counts.any(0))
    yield pd.DataFrame({"bucket": used, "clean": counts[0, used], "toxic": counts[1, used]})


def _regression(texts: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights of the scaled features, by gradient descent on the logistic loss of both labels alike."""
    texts = [np.append(t, len(ratios)) for t in texts]  # the last feature occurs everywhere: the bias
    ratios = np.append(ratios, 1.0)
    columns, starts = np.concatenate(texts), np.cumsum([0, *map(len, texts)][:-1])
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    balance = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (1 - labels).sum()))
    weights, squares = np.zeros(len(ratios)), np.full(len(ratios), 1e-12)
    for _ in range(STEPS):
        error = (_sigmoid(np.add.reduceat((weights * ratios)[columns], starts)) - labels) * balance
        slope = np.bincount(columns, error[rows], len(ratios)) * ratios + PENALTY * weights
        squares += slope**2
        weights -= 0.1 * slope / np.sqrt(squares)
    return (weights * ratios)[:-1], float(weights[-1])


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on the documents that ``labels`` (``doc_id, toxic`` with 0 or 1) names.

    Labels that are null or name no document are passed over. Without any
    labelled document every text scores 0.5.
    """
    labels = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = rows_with_labels(docs.select("doc_id", "text"), labels.where("doc_id is not null"), "toxic")
    counts = (in_batches(known).select("toxic", "text").mapInPandas(_document_counts, "bucket int, clean bigint, toxic bigint")
              .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas())
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    ratio = np.log((counts["toxic"] + 1) / (totals.get(1, 0) + 2)) - np.log((counts["clean"] + 1) / (totals.get(0, 0) + 2))
    error = np.sqrt(1 / (counts["clean"] + 1) + 1 / (counts["toxic"] + 1))
    chosen = ratio.abs() >= np.maximum(LEAST_RATIO, LEAST_ERRORS * error)
    ratios, weights = np.zeros(1 << BUCKET_BITS), np.zeros(1 << BUCKET_BITS)
    ratios[counts["bucket"][chosen]] = ratio[chosen]
    informative = np.flatnonzero(ratios)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = np.concatenate([o[ratios[o & BUCKET_MASK] != 0]
                                  for o in grams.memberships(batch["text"], GRAM_BYTES, BUCKET_BITS)])
            places = np.searchsorted(informative, own & BUCKET_MASK).astype(np.int32)
            bounds = np.searchsorted(own, np.arange(len(batch) + 1) << BUCKET_BITS)
            yield pd.DataFrame({"toxic": batch["toxic"],
                                "features": [places[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]})

    chosen = sampled(known.select("doc_id", "toxic"), "toxic", SAMPLE_ROWS).distinct()
    sample = (rows_with_labels(docs.select("doc_id", "text"), chosen, "toxic")
              .mapInPandas(features, "toxic int, features binary").toPandas())
    if sample.empty:
        return Model(weights, 0.0)
    found, bias = _regression([np.frombuffer(f, np.int32) for f in sample["features"]],
                              sample["toxic"].to_numpy(), ratios[informative])
    weights[informative] = found
    return Model(weights, bias)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` for every row: how likely its whole text is toxic, 0 to 1.

    Null and empty texts get the score of a text without known n-grams. Other
    columns are ignored; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": shared.value.score(batch["text"])})

    return in_batches(docs).select("doc_id", "text").mapInPandas(scores, "doc_id bigint, score double")
