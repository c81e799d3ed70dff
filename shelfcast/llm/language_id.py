"""Language identification with averaged subword embeddings.

A text is the average of the embeddings of its hashed subwords; a linear
softmax layer turns it into one probability per language. Both are trained by
stochastic gradient descent. A temperature and a rejection threshold are then
calibrated on examples that the training has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import grams
from shelfcast.llm.shared import in_batches, rows_with_ids, sampled

SUBWORD_BYTES = 4
BUCKET_BITS = 16
DIMENSIONS = 16
#: Documents of each language that the model is trained on, at most about.
SAMPLE_ROWS = 500
EPOCHS = 5
BATCH = 16
RATE = 20.0
#: Predictions are accepted above the score at which this share of them was right in calibration.
PRECISION = 0.99
UNKNOWN = "und"


@dataclass(frozen=True)
class Model:
    """Scores of every subword bucket for every language; a text's logits are their averages plus ``bias``."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def predict(self, texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """The best language's index and its probability for each text."""
        totals, counts = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for piece in grams.pieces(texts, SUBWORD_BYTES, BUCKET_BITS):
            # Every other sum runs over n-grams that reach into the next text.
            bounds = np.stack([piece.starts, piece.stops], 1).ravel()
            for k in range(len(self.languages)):
                sums = np.add.reduceat(np.append(self.scores[k][piece.buckets], 0), bounds)[::2]
                np.add.at(totals[:, k], piece.owners, sums)
            np.add.at(counts, piece.owners, piece.stops - piece.starts)
        odds = _softmax((totals / counts[:, None] + self.bias) / self.temperature)
        return odds.argmax(1), odds.max(1)


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(1, keepdims=True))
    return powers / powers.sum(1, keepdims=True)


def _examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Bucket counts of every text; a very long text gives several examples."""
    for batch in batches:
        languages = batch["lang"].to_numpy()
        for piece in grams.pieces(batch["text"], SUBWORD_BYTES, BUCKET_BITS):
            found = [np.unique(piece.buckets[a:b], return_counts=True) for a, b in zip(piece.starts, piece.stops)]
            yield pd.DataFrame({"lang": languages[piece.owners],
                                "buckets": [b.astype(np.int32).tobytes() for b, _ in found],
                                "shares": [(n / n.sum()).astype(np.float32).tobytes() for _, n in found]})


def _fit(texts: list[np.ndarray], shares: list[np.ndarray], labels: np.ndarray, languages: list[str]) -> Model:
    random = np.random.default_rng(0)
    embeddings = random.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((DIMENSIONS, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    order = random.permutation(len(texts))
    held = order[: max(1, len(order) // 5)]
    trained = order[len(held) :] if len(order) > 5 else order
    steps, step = EPOCHS * -(-len(trained) // BATCH), 0
    for _ in range(EPOCHS):
        random.shuffle(trained)
        for at in range(0, len(trained), BATCH):
            own = trained[at : at + BATCH]
            buckets, weight = np.concatenate([texts[i] for i in own]), np.concatenate([shares[i] for i in own])
            starts = np.cumsum([0] + [len(texts[i]) for i in own[:-1]])
            mean = np.add.reduceat(embeddings[buckets] * weight[:, None], starts)
            error = _softmax(mean @ layer + bias)
            error[np.arange(len(own)), labels[own]] -= 1
            rate = RATE * (1 - step / steps)
            slope = np.repeat(error @ layer.T, [len(texts[i]) for i in own], 0) * weight[:, None]
            layer -= rate * (mean.T @ error) / len(own)
            bias -= rate * error.mean(0) / 10
            np.add.at(embeddings, buckets, -rate * slope)
            step += 1
    scores = (embeddings @ layer).astype(np.float32)
    logits = np.stack([shares[i] @ scores[texts[i]] for i in held]) + bias
    right = logits.argmax(1) == labels[held]
    loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(held)), labels[held]] + 1e-9).mean()
    temperature = min(np.geomspace(0.05, 5, 40), key=loss)
    odds = _softmax(logits / temperature).max(1)
    ranked = np.argsort(-odds)
    precise = np.flatnonzero(np.cumsum(right[ranked]) >= PRECISION * np.arange(1, len(held) + 1))
    least = float(odds[ranked[precise[-1]]]) if len(precise) else 1.0
    return Model(languages, np.ascontiguousarray(scores.T), bias, float(temperature), least)


def train(docs: DataFrame) -> Model:
    """Fit on ``text`` and ``lang`` of a bounded sample of each language; rows without either are passed over.

    Without any such row the model knows no language and every text is ``und``.
    """
    known = in_batches(docs).where("lang is not null and text is not null")
    chosen = sampled(known.select("doc_id", "lang"), "lang", SAMPLE_ROWS)
    sample = (rows_with_ids(known.select("doc_id", "lang", "text"), chosen).select("lang", "text")
              .mapInPandas(_examples, "lang string, buckets binary, shares binary").toPandas())
    if sample.empty:
        return Model([UNKNOWN], np.zeros((1, 1 << BUCKET_BITS), np.float32), np.zeros(1, np.float32))
    languages = sorted(set(sample["lang"]))
    sample = sample.sort_values(["lang", "buckets"])  # the same model, however tasks ended
    return _fit([np.frombuffer(b, np.int32) for b in sample["buckets"]], [np.frombuffer(s, np.float32) for s in sample["shares"]],
                np.searchsorted(languages, sample["lang"]), languages)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` for every row, from its whole text alone.

    Null texts and texts without letters are ``und`` with score 0. ``accepted``
    is false where the score is too low to be trusted. Other columns are
    ignored; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predictions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = np.array(shared.value.languages, object)
        for batch in batches:
            best, score = shared.value.predict(batch["text"])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": names[best], "score": score, "letters": batch["letters"]})

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = in_batches(docs).select("doc_id", "text", letters.alias("letters")).mapInPandas(
        predictions, "doc_id bigint, lang_pred string, score double, letters boolean")
    score = F.when(F.col("letters") & (F.col("lang_pred") != UNKNOWN), F.col("score")).otherwise(0.0)
    return found.select("doc_id", F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                        score.alias("score"), (score >= model.least_score).alias("accepted"))
