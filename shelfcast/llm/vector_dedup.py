"""Near-duplicate embeddings through binary codes that are learned by iterative quantisation.

A rotation is learned that turns vectors into balanced bits with little loss.
Parts of the code are the keys of several hash tables: vectors that point in
nearly the same direction differ in few bits, so some part is likely to be
equal. Vectors that share a key and differ in few bits of the whole code are
compared by their original entries.

Work within a key is split into cells of bounded size. A cell reports for each
vector how many links it has and one chain of links that joins what belongs
together, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.graph import components
from shelfcast.llm.shared import cut, in_batches, rows_with_ids
from shelfcast.llm.vectors import usable, usual_length

COSINE = 0.95
#: The codes are learned on about so many vectors; all others are only encoded.
SAMPLE_ROWS = 8_000
ITERATIONS = 30
#: Keys get one more bit whenever the table doubles, so that about so many vectors share one.
SHARING = 256
#: Tables are added until this share of pairs with a cosine of exactly ``COSINE`` meets in one of them.
RECALL = 0.98
MOST_TABLES = 64
#: Vectors of a key that one side of a cell holds.
BLOCK = 2048
SLICE = 512


@dataclass(frozen=True)
class Codes:
    """``axes`` holds one rotation after the other, each of ``bits`` columns."""

    mean: np.ndarray
    axes: np.ndarray
    bits: int
    key_bits: int
    tables: int
    most_different: int

    def signs(self, rows: np.ndarray) -> np.ndarray:
        units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
        return (units - self.mean) @ self.axes > 0

    def keys(self, signs: np.ndarray) -> np.ndarray:
        """One number per table, from neighbouring bits of a rotation."""
        if not self.key_bits:
            return np.zeros((len(signs), 1), np.int64)
        each = self.bits // self.key_bits
        starts = [t // each * self.bits + t % each * self.key_bits for t in range(self.tables)]
        weights = 1 << np.arange(self.key_bits, dtype=np.int64)
        return np.stack([signs[:, s : s + self.key_bits] @ weights for s in starts], 1)

    def words(self, signs: np.ndarray) -> np.ndarray:
        """The first rotation's bits as one number."""
        packed = np.packbits(signs[:, : self.bits], axis=1)
        return np.pad(packed, ((0, 0), (0, 8 - packed.shape[1]))).view(np.int64)[:, 0]


def _rotation(centred: np.ndarray, random: np.random.Generator, bits: int) -> np.ndarray:
    """Principal axes, rotated until the signs are as near to the values as they get."""
    _, axes = np.linalg.eigh(centred.T @ centred)
    axes = axes[:, ::-1][:, :bits]
    values = centred @ axes
    turn = np.linalg.qr(random.normal(size=(bits, bits)))[0]
    for _ in range(ITERATIONS):
        left, _, right = np.linalg.svd(np.where(values @ turn > 0, 1.0, -1.0).T @ values)
        turn = (left @ right).T
    return axes @ turn


def learn_codes(sample: np.ndarray, count: int) -> Codes:
    """Codes for ``count`` vectors like those of ``sample``, none of which may be zero."""
    random = np.random.default_rng(0)
    units = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    bits = min(sample.shape[1], 64)
    key_bits = min(bits, max(0, int(np.ceil(np.log2(max(1, count / SHARING))))))
    # Partners at exactly the least cosine show how often bits and keys differ.
    noise = random.normal(size=units.shape)
    noise -= (noise * units).sum(1, keepdims=True) * units
    noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
    partners = COSINE * units + np.sqrt(1 - COSINE**2) * noise
    mean, axes = units.mean(0), np.empty((units.shape[1], 0))
    tables, met, most_different = 0, np.zeros(len(units), bool), bits
    while met.mean() < RECALL and tables < MOST_TABLES:
        axes = np.append(axes, _rotation(units - mean, random, bits), 1)
        codes = Codes(mean, axes, bits, key_bits, axes.shape[1] // bits * (bits // key_bits) if key_bits else 1, bits)
        signs = codes.signs(units), codes.signs(partners)
        if not tables:
            most_different = int(np.quantile((signs[0] != signs[1]).sum(1), 0.999)) + 1
        same = codes.keys(signs[0]) == codes.keys(signs[1])
        while met.mean() < RECALL and tables < same.shape[1]:
            met |= same[:, tables]
            tables += 1
    return Codes(mean, axes, bits, key_bits, tables, most_different)


def _in_cells(entries: DataFrame) -> DataFrame:
    """The entries (``table, key, ...``) once for each cell that they belong to, with the cells one after another.

    A key of many vectors is parted into blocks; a cell holds one block or two.
    """
    counts = entries.groupBy("table", "key").agg(F.count("*").alias("held")).where("held > 1")
    blocks = cut(counts.withColumn("blocks", F.ceil(F.col("held") / BLOCK)).drop("held"))
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks"))
    others = F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)
    cell = ["table", "key", "low", "high"]
    return (entries.join(blocks, ["table", "key"]).withColumn("block", own).withColumn("other", F.explode(others))
            .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("blocks", "other")
            .repartition(*cell).sortWithinPartitions(*cell))


def _each_cell(work: Callable[[pd.DataFrame], pd.DataFrame]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Apply ``work`` to the rows of each cell of two or more vectors; a cell may span batches."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            cells = rows[["table", "key", "low", "high"]].to_numpy()
            edges = np.flatnonzero((cells[1:] != cells[:-1]).any(1)) + 1
            last = edges[-1] if len(edges) else 0
            yield from (work(rows.iloc[a:b]) for a, b in zip([0, *edges[:-1]], edges) if b - a > 1)
            rest = rows.iloc[last:]
        if rest is not None and len(rest) > 1:
            yield work(rest)
    return run


def _of_other_blocks(rows: pd.DataFrame, at: slice) -> np.ndarray | bool:
    """Which pairs a cell is for: those of its two blocks, or all pairs of its only one."""
    block = rows["block"].to_numpy()
    return block[at, None] != block if rows["low"].iloc[0] != rows["high"].iloc[0] else True


def _close(codes: Codes) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Vectors of a cell that have another one with a similar code there."""
    def work(rows: pd.DataFrame) -> pd.DataFrame:
        words, found = rows["word"].to_numpy().view(np.uint64), np.zeros(len(rows), bool)
        for start in range(0, len(rows), SLICE):
            at = slice(start, start + SLICE)
            near = (np.bitwise_count(words[at, None] ^ words) <= codes.most_different) & _of_other_blocks(rows, at)
            near[np.arange(len(near)), np.arange(start, start + len(near))] = False
            found[at] |= near.any(1)
        return rows.loc[found, ["vec_id"]]
    return work


def _linked(length: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """For each linked vector of a cell the number of its partners, and one of them so that all that are linked hang together.

    A pair that shares several keys counts in the first of their tables alone.
    """
    def work(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = np.array([np.frombuffer(v, np.float32) for v in rows["vector"]], np.float64).reshape(len(rows), length)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        keys, copies, table = np.array(rows["keys"].tolist()), rows["copies"].to_numpy(), rows["table"].iloc[0]
        links = np.zeros((len(rows), len(rows)), bool)
        for start in range(0, len(rows), SLICE):
            at = slice(start, start + SLICE)
            links[at] = (vectors[at] @ vectors.T >= COSINE) & _of_other_blocks(rows, at)
            for t in range(table):
                links[at] &= keys[at, t, None] != keys[:, t]
        np.fill_diagonal(links, False)
        counts = links @ copies
        ids, to = rows["vec_id"].to_numpy(), np.full(len(rows), -1)
        left = counts > 0
        for first in np.flatnonzero(left):
            edge = np.array([first]) if left[first] else ()
            left[first] = False
            while len(edge):
                reached = np.flatnonzero(links[edge].any(0) & left)
                to[reached] = edge[links[np.ix_(edge, reached)].argmax(0)]
                left[reached] = False
                edge = reached
        at = np.flatnonzero(counts)
        return pd.DataFrame({"vec_id": ids[at], "links": counts[at], "other": ids[np.where(to[at] < 0, at, to[at])]})
    return work


def near_duplicate_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, n_links, component_id`` for every row.

    Vectors are linked when the cosine of their angle is at least ``COSINE``.
    Every reported link is computed from the original entries in double
    precision; of links at exactly that cosine about ``RECALL`` are found, of
    closer ones nearly all. ``n_links`` counts linked rows, and ``component_id``
    is the smallest id that links lead to, the row's own included. Rows with
    equal vectors are always linked.

    Vectors that are null or zero, hold null or non-finite entries, or differ in
    length from most others are linked with nothing. Other columns are ignored;
    an empty table gives no rows.
    """
    rows = in_batches(embeddings).select("vec_id", "embedding")
    length = usual_length(rows, "embedding")
    count = rows.where(F.size("embedding") == length).count() if length else 0
    # Many rows may be copies of one vector, which teaches nothing, so the sample has different ones.
    share = F.pmod(F.xxhash64("embedding"), F.lit(1 << 20)) < (1 << 20) * SAMPLE_ROWS / max(count, 1)
    sample = rows.where((F.size("embedding") == length) & share).select("embedding").distinct().toPandas()
    _, sample = usable(sample["embedding"], length)
    sample = sample[sample.any(1)]
    alone = rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    if not len(sample):
        return alone
    codes = learn_codes(sample[np.lexsort(sample.T)], count)
    shared = embeddings.sparkSession.sparkContext.broadcast(codes)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at, found = usable(batch["embedding"], length)
            real = found.any(1)
            signs = shared.value.signs(found[real])
            yield pd.DataFrame({"vec_id": batch["vec_id"].to_numpy()[at[real]], "one": batch["one"].to_numpy()[at[real]],
                                "two": batch["two"].to_numpy()[at[real]], "word": shared.value.words(signs),
                                "keys": list(shared.value.keys(signs))})

    # Two hashes stand for the vector, so that copies are one entry of the tables, however many there are.
    same = ["one", "two"]
    coded = cut(rows.withColumns({"one": F.xxhash64(F.lit(1), "embedding"), "two": F.xxhash64(F.lit(2), "embedding")})
                .mapInPandas(encode, "vec_id bigint, one bigint, two bigint, word bigint, keys array<bigint>"))
    entries = cut(coded.groupBy(*same).agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"),
                                           F.any_value("word").alias("word"), F.any_value("keys").alias("keys")))
    posted = F.posexplode("keys").alias("table", "key")
    close = cut(_in_cells(entries.select("vec_id", "word", posted)).mapInPandas(_each_cell(_close(codes)), "vec_id bigint").distinct())
    originals = rows_with_ids(rows, close, "vec_id").mapInPandas(_as_bytes, "vec_id bigint, vector binary")
    compared = entries.join(originals, "vec_id").select("vec_id", "vector", "copies", "keys", posted)
    found = cut(_in_cells(compared).mapInPandas(_each_cell(_linked(length)), "vec_id bigint, links bigint, other bigint"))
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    joined = components(found.select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    classes = (entries.join(counts, "vec_id", "left").join(joined, F.col("vec_id") == F.col("node"), "left")
               .select(*same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "vec_id").alias("component_id"))
               .where("n_links > 0"))
    linked = coded.select("vec_id", *same).join(classes, same).select("vec_id", "n_links", "component_id")
    return (rows.select("vec_id").join(linked, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")))


def _as_bytes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"vec_id": batch["vec_id"], "vector": [np.asarray(v, np.float32).tobytes() for v in batch["embedding"]]})
