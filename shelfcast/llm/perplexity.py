"""Quality of documents by their perplexity under interpolated modified Kneser-Ney models of trusted text.

One model predicts each word from the two before it and learns from every
sequence of words. The other predicts each character from the three before it
and judges how words are spelled, also unknown ones. Their counts come from
trusted text and stay distributed: they are sharded by n-gram and joined with
the n-grams that the documents hold. An n-gram is one 64-bit number, the last
unit lowest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import words
from shelfcast.llm.shared import cut, in_batches, rows_with_ids

#: Documents stay up to the perplexity that this share of their language's trusted documents keeps to.
QUANTILE = 0.995
#: One of so many trusted documents is kept out of the models and sets the limits.
FOLDS = 4
SCORES = "doc_id bigint, lang string, perplexity double, word_perplexity double"
Units = tuple[np.ndarray, np.ndarray]


def characters(texts: pd.Series) -> Units:
    """UTF-16 units of all texts, and the number of each text's units."""
    parts = [(t or "").encode("utf-16-le", "surrogatepass") for t in texts]
    return np.frombuffer(b"".join(parts), np.uint16).astype(np.uint64), np.array([len(p) // 2 for p in parts], np.int64)


def word_numbers(texts: pd.Series) -> Units:
    """A number of 21 bits for each word of all texts, and the number of each text's words."""
    hashes, firsts = words.word_hashes([(t or "").encode("utf-8", "surrogatepass") for t in texts])
    return hashes % np.uint64((1 << 21) - 1) + np.uint64(1), np.diff(firsts)


@dataclass(frozen=True)
class Kind:
    """N-grams of ``order`` units that ``units`` cuts texts into, with ``bits`` bits for each unit."""

    order: int
    bits: int
    units: Callable[[pd.Series], Units]

    def grams(self, texts: pd.Series) -> Units:
        """The n-gram that ends at each unit, with zeros before a text, and each text's number of units."""
        units, sizes = self.units(texts)
        place = np.arange(len(units)) + np.repeat(np.arange(1, len(sizes) + 1) * (self.order - 1), sizes)
        padded = np.zeros(len(units) + len(sizes) * (self.order - 1), np.uint64)
        padded[place] = units
        found = np.zeros(len(units), np.uint64)
        for k in range(self.order):
            found |= padded[place - k] << np.uint64(self.bits * k)
        return found.view(np.int64), sizes

    def context(self, gram: str) -> Column:
        return F.shiftrightunsigned(gram, self.bits)

    def suffix(self, gram: str, order: int) -> Column:
        """An n-gram of ``order`` units without its first one."""
        return F.col(gram).bitwiseAND(F.lit((1 << self.bits * (order - 1)) - 1))


KINDS = (Kind(4, 16, characters), Kind(3, 21, word_numbers))


def _groups(batch: pd.DataFrame, limit: int = 1 << 20) -> Iterator[pd.DataFrame]:
    """Neighbouring rows whose texts have about ``limit`` characters together."""
    place = batch["text"].str.len().fillna(0).cumsum() // limit
    yield from (rows for _, rows in batch.groupby(place, sort=False))


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for rows in _groups(batch):
            for i, kind in enumerate(KINDS):
                found, count = np.unique(kind.grams(rows["text"])[0], return_counts=True)
                yield pd.DataFrame({"kind": i, "gram": found, "n": count})


def _block_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The distinct n-grams of every block; a block in several parts may name one more than once."""
    block, held = None, [np.empty(0, np.int64)] * len(KINDS)

    def result() -> Iterator[pd.DataFrame]:
        yield from (pd.DataFrame({"block": block, "kind": i, "gram": own}) for i, own in enumerate(held) if len(own))

    for batch in batches:
        for own, rows in batch.groupby("block", sort=False):
            if own != block:
                yield from result()
                held = [h[:0] for h in held]
            block = own
            for part in _groups(rows):
                held = [np.union1d(h, kind.grams(part["text"])[0]) for h, kind in zip(held, KINDS)]
    yield from result()


def _discounts(counts: DataFrame) -> list[float]:
    """What is taken off counts of 1, 2, and 3 or more, estimated from how many n-grams have counts of 1 to 4."""
    t = counts.agg(*[F.count_if(F.col("n") == k).alias(str(k)) for k in range(1, 5)]).first()
    if not all(t):
        return [0.5, 0.75, 0.9]  # too little text to tell
    y = t[0] / (t[0] + 2 * t[1])
    return [min(max(k - (k + 1) * y * t[k] / t[k - 1], 0.1), k) for k in (1, 2, 3)]


def _model(counts: DataFrame, kind: Kind) -> dict[int, tuple[DataFrame, DataFrame]]:
    """For each order the discounted counts ``gram, mass`` and, for each context, ``context, total, spare``."""
    tables = {}
    for order in range(kind.order, 0, -1):
        if order < kind.order:  # lower orders count the different units that an n-gram follows
            counts = cut(counts.groupBy(kind.suffix("gram", order + 1).alias("gram")).agg(F.count("*").alias("n")))
        discount = _discounts(counts)
        taken = F.element_at(F.array(*map(F.lit, discount)), F.least("n", F.lit(3)).cast("int"))
        contexts = (counts.groupBy(kind.context("gram").alias("context"))
                    .agg(F.sum("n").alias("total"), F.sum(taken).alias("spare")))
        tables[order] = counts.select("gram", (F.col("n") - taken).alias("mass")), contexts
    return tables


def _chances(grams: DataFrame, tables: dict[int, tuple[DataFrame, DataFrame]], kind: Kind, order: int) -> DataFrame:
    """``gram, chance``: the interpolated probability of each n-gram's last unit after the others."""
    if order == 0:
        return grams.select("gram", F.lit(2.0**-kind.bits).alias("chance"))
    counts, contexts = tables[order]
    lower = _chances(grams.select(kind.suffix("gram", order).alias("gram")).distinct(), tables, kind, order - 1)
    found = (grams.withColumn("context", kind.context("gram")).withColumn("rest", kind.suffix("gram", order))
             .join(counts, "gram", "left").join(contexts, "context", "left")
             .join(lower.select(F.col("gram").alias("rest"), F.col("chance").alias("less")), "rest"))
    chance = (F.coalesce("mass", F.lit(0.0)) + F.col("spare") * F.col("less")) / F.col("total")
    return found.select("gram", F.coalesce(chance, "less").alias("chance"))  # a context that is unknown tells nothing


def _block_scores(key: tuple, docs: pd.DataFrame, costs: pd.DataFrame) -> pd.DataFrame:
    tables = [costs[costs["kind"] == i].sort_values("gram") for i in range(len(KINDS))]
    found = []
    for rows in _groups(docs):
        means = []
        for kind, table in zip(KINDS, tables):
            own, sizes = kind.grams(rows["text"])
            cost = -np.log(table["chance"].to_numpy(np.float64))[np.searchsorted(table["gram"].to_numpy(), own)] if len(own) else None
            total = np.bincount(np.repeat(np.arange(len(sizes)), sizes), cost, len(sizes))
            means.append(np.where(sizes > 0, np.exp(total / np.maximum(sizes, 1)), np.nan))
        found.append(pd.DataFrame({"doc_id": rows["doc_id"], "lang": rows["lang"], "perplexity": means[0], "word_perplexity": means[1]}))
    return pd.concat(found) if found else pd.DataFrame(columns=[c.split()[0] for c in SCORES.split(", ")])


def perplexities(docs: DataFrame, trusted: DataFrame, block: Column) -> DataFrame:
    """For every row its perplexities by models of the ``text`` of ``trusted``.

    ``perplexity`` is per character, ``word_perplexity`` per word. Null and empty
    texts have null perplexities, texts without words null ones per word.
    ``block`` is an expression over the columns of ``docs`` that parts them into
    blocks of some megabytes; rows that lie together in their files should share
    one. Each block gathers the probabilities of the n-grams that it holds.
    """
    rows = in_batches(docs).select("doc_id", "lang", "text", block.cast("bigint").alias("block"))
    held = cut(rows.select("block", "text").mapInPandas(_block_grams, "block bigint, kind int, gram bigint"))
    counts = cut(in_batches(trusted).select("text").mapInPandas(_counts, "kind int, gram bigint, n bigint")
                 .groupBy("kind", "gram").agg(F.sum("n").alias("n")))
    costs = None
    for i, kind in enumerate(KINDS):
        own = held.where(F.col("kind") == i)
        tables = _model(counts.where(F.col("kind") == i).select("gram", "n"), kind)
        # Single precision is ample for a mean over a text and halves what every block gathers.
        chances = _chances(own.select("gram").distinct(), tables, kind, kind.order).withColumn("chance", F.col("chance").cast("float"))
        found = own.join(cut(chances), "gram").select("block", "kind", "gram", "chance")
        costs = found if costs is None else costs.unionByName(found)
    scores = rows.groupBy("block").cogroup(costs.groupBy("block")).applyInPandas(_block_scores, SCORES)
    return scores.withColumns({c: F.nanvl(c, F.lit(None).cast("double")) for c in scores.columns[2:]})


def quality(docs: DataFrame, labels: DataFrame, block: Column, quantile: float = QUANTILE) -> DataFrame:
    """``doc_id, lang, perplexity, threshold, word_perplexity, word_threshold, kept`` for every row.

    ``labels`` (``doc_id, quality``) marks trusted documents with 1. One in
    ``FOLDS`` of them is kept out of the models. A document stays when each
    perplexity is at most the ``quantile`` of those of its language, or of all
    where that language has none. Texts without perplexity don't stay; those
    without words are judged by their characters alone. Where no trusted document
    is kept out, all others stay.
    """
    trusted = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    kept_out = F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)) == 0
    scores = cut(perplexities(docs, rows_with_ids(docs, trusted.where(~kept_out)), block))
    known = scores.join(trusted.where(kept_out), "doc_id", "left_semi")
    limits = [F.percentile_approx(c, quantile, 10_000).alias(t)
              for c, t in (("perplexity", "threshold"), ("word_perplexity", "word_threshold"))]
    overall = known.agg(*limits).first()
    by_lang = known.groupBy(F.col("lang").alias("own")).agg(*limits)
    threshold = {t: F.coalesce(t, F.lit(overall[t]).cast("double"), F.lit(float("inf"))) for t in ("threshold", "word_threshold")}
    return (scores.join(by_lang, scores["lang"].eqNullSafe(by_lang["own"]), "left").withColumns(threshold)
            .select("doc_id", "lang", "perplexity", "threshold", "word_perplexity", "word_threshold")
            .withColumn("kept", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False))
                        & F.coalesce(F.col("word_perplexity") <= F.col("word_threshold"), F.lit(True))))
