"""Whitening of embeddings, with a covariance that is computed exactly.

Entries become whole numbers in steps of ``1 / SCALE``. For sums of products,
each dimension's numbers are shifted to start at 0 and cut into bit planes;
a plane's bits of 64 rows make one word. The number of rows where bit a of one
dimension and bit b of another are both set, times ``2 ** (a + b)``, adds up to
the exact product of the two dimensions, in whatever order rows come.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.shared import cut, in_batches
from shelfcast.llm.vectors import usable, usual_length

SCALE = 256
COMPONENTS = 4
#: Products of planes are added up in groups of so many neighbouring powers of two, which keeps each sum below 2 ** 63.
POWERS = 24
#: Words that are compared at a time.
WORDS = 1 << 17
LARGEST = 2.0**62
RESULT = "n bigint, deviation decimal(38,0), whitened array<double>"


@dataclass(frozen=True)
class Whitening:
    """What whitens a vector of whole numbers: their sums over ``n`` vectors, and one column per component."""

    n: int
    sums: list[int]
    columns: np.ndarray
    explained: list[float]

    def deviations(self, rows: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """``rows - mean``, and exactly the sum of ``(n * rows - sums) ** 2`` for each row."""
        sums = np.array(self.sums, object)
        largest = self.n * float(np.abs(rows).max(initial=0)) + max(abs(float(s)) for s in self.sums)
        if largest**2 * len(sums) < LARGEST:
            off = self.n * rows - sums.astype(np.int64)
        else:
            off = self.n * rows.astype(object) - sums
        return (off / self.n).astype(np.float64), (off * off).sum(1).tolist()


def _whole(rows: np.ndarray) -> np.ndarray:
    """Entries in steps of ``1 / SCALE``, rounded down; beyond ``LARGEST`` they stay there."""
    return np.clip(np.floor(SCALE * rows), -LARGEST, LARGEST).astype(np.int64)


def _packed(rows: np.ndarray) -> list[bytes]:
    """Each row's numbers as bytes, two for each number where that is enough for the row."""
    short = (np.abs(rows) < 1 << 15).all(1)
    return [(row.astype("<i2") if s else row.astype("<i8")).tobytes() for row, s in zip(rows, short)]


def _unpacked(packed: pd.Series, length: int) -> np.ndarray:
    rows = [np.frombuffer(p, "<i2" if len(p) == 2 * length else "<i8") for p in packed]
    return np.array(rows, np.int64).reshape(len(rows), length)


def _products(rows: np.ndarray, low: int, bits: int, totals: np.ndarray) -> None:
    """Add the products of all pairs of dimensions to ``totals``, one table for each group of powers.

    A last dimension that is always 1 makes the sums and the number of rows part of the table.
    """
    shifted = rows.view(np.uint64) - np.uint64(low % (1 << 64))
    shifted = np.append(shifted, np.ones((len(rows), 1), np.uint64), 1).T
    words = -(-len(rows) // 64)
    planes = np.zeros((bits, len(shifted), words * 8), np.uint8)
    for b in range(bits):
        packed = np.packbits((shifted >> np.uint64(b)).astype(np.uint8) & 1, axis=1)
        planes[b, :, : packed.shape[1]] = packed
    planes = planes.view(np.uint64)
    used = np.flatnonzero(planes.any((1, 2)))
    step = max(1, WORDS // (len(shifted) * words))
    for a in used:
        for b in used[used >= a]:
            group, power = divmod(int(a + b), POWERS)
            for i in range(0, len(shifted), step):
                both = np.bitwise_count(planes[a, i : i + step, None] & planes[b]).sum(2, dtype=np.int64) << power
                totals[group, i : i + step] += both
                if a != b:
                    totals[group, :, i : i + step] += both.T


def _moments(fit: DataFrame, length: int) -> tuple[int, np.ndarray, np.ndarray]:
    """The number of vectors, each dimension's sum, and the covariance times ``n ** 2``, all exact."""
    low, high = fit.agg(F.min("low"), F.max("high")).first()
    bits = max(1, (high - low).bit_length())
    groups = 2 * (bits - 1) // POWERS + 1

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((groups, length + 1, length + 1), np.int64)
        for batch in batches:
            if len(batch):
                _products(_unpacked(batch["vector"], length), low, bits, totals)
        for group, table in enumerate(totals):
            yield pd.DataFrame({"power": group * POWERS, "one": range(length + 1), "totals": list(table)})

    found = (in_batches(fit).select("vector").mapInPandas(partial, "power int, one int, totals array<bigint>")
             .select("power", "one", F.posexplode("totals").alias("other", "total"))
             .groupBy("power", "one", "other").agg(F.sum("total").alias("total")).toPandas())
    moments = np.zeros((length + 1, length + 1), object)  # Python's own numbers have room for any sum
    for power, one, other, total in found.itertuples(index=False):
        moments[one, other] += int(total) << power
    n = moments[-1, -1]
    sums = moments[-1, :-1] + n * low
    return n, sums, n * moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])


def _identity_error(fit: DataFrame, model: Whitening) -> float:
    """The largest difference between the whitened vectors' covariance, as it turns out, and the identity."""
    length, kinds = model.columns.shape
    shared = fit.sparkSession.sparkContext.broadcast(model)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((kinds, kinds))
        for batch in batches:
            white = shared.value.deviations(_unpacked(batch["vector"], length))[0] @ shared.value.columns
            total += white.T @ white
        yield pd.DataFrame({"one": range(kinds), "totals": list(total)})

    found = (in_batches(fit).select("vector").mapInPandas(partial, "one int, totals array<double>")
             .select("one", F.posexplode("totals").alias("other", "total"))
             .groupBy("one", "other").agg((F.sum("total") / model.n).alias("covariance")))
    used = [k for k in range(kinds) if model.explained[k] > 0]
    error = F.abs(F.col("covariance") - (F.col("one") == F.col("other")).cast("double"))
    return found.where(F.col("one").isin(used) & F.col("other").isin(used)).agg(F.max(error)).first()[0] or 0.0


def fit_whitening(fit: DataFrame, length: int, components: int = COMPONENTS) -> Whitening:
    """Principal components of the different vectors in ``fit`` (``vector, low, high``), by falling variance."""
    n, sums, products = _moments(fit, length)
    # Whole numbers up to here; each quotient is rounded once.
    covariance = np.array([[p / (n * n) for p in row] for row in products], np.float64)
    variances, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    variances, vectors, total = variances[order], vectors[:, order], np.trace(covariance)
    vectors = vectors * np.sign(vectors[np.abs(vectors).argmax(0), range(len(order))])
    real = variances > 1e-12 * total
    columns = np.where(real, vectors / np.sqrt(np.where(real, variances, 1)), 0)
    return Whitening(n, [int(s) for s in sums], columns, [float(v / total) if r else 0.0 for v, r in zip(variances, real)])


def whiten(embeddings: DataFrame, components: int = COMPONENTS, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """``key, n, deviation, whitened, explained, identity_error`` for every usable vector.

    ``whitened`` has one number for each of the first ``components`` principal
    components; over the ``n`` different vectors these numbers have mean 0,
    variance 1 and no correlation. ``deviation`` is the exact squared distance
    from the mean, in steps of ``1 / SCALE`` and times ``n ** 2``. ``explained``
    is each component's share of the variance; one without any has share 0 and
    the number 0. ``identity_error`` tells how far the measured covariance is
    from the identity.

    Vectors that are null, hold null or non-finite entries, or differ in length
    from most others give no row. Repeated vectors count once for the fit, and
    each gets its row. Other columns are ignored; without usable vectors there
    are no rows.
    """
    rows = in_batches(embeddings).select(key, column)
    length = usual_length(rows, column)
    result = f"{key} {rows.schema[key].dataType.simpleString()}, {RESULT}"

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = _whole(usable(batch[column], length)[1])
            if len(found):
                yield pd.DataFrame({"vector": _packed(found), "low": found.min(1), "high": found.max(1)})

    fit = cut(rows.select(column).mapInPandas(whole, "vector binary, low bigint, high bigint").distinct())
    if fit.isEmpty():
        model, error = None, 0.0
    else:
        model = fit_whitening(fit, length, components)
        error = _identity_error(fit, model)
    shared = embeddings.sparkSession.sparkContext.broadcast(model)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at, found = usable(batch[column], length)
            if len(at):
                centred, deviations = shared.value.deviations(_whole(found))
                yield pd.DataFrame({key: batch[key].to_numpy()[at], "n": shared.value.n, "deviation": [Decimal(d) for d in deviations],
                                    "whitened": list(centred @ shared.value.columns)})

    explained = F.array(*[F.lit(e) for e in model.explained]) if model else F.array().cast("array<double>")
    return (rows if model else rows.limit(0)).mapInPandas(project, result).withColumns(
        {"explained": explained, "identity_error": F.lit(error)})
