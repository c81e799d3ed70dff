"""Near-duplicate documents through an inverted index over MinHash signatures.

Every document has the set of its five-word shingles and a signature of their
minima under many hash functions. Documents are posted under each pair of
coordinate and value. Two documents whose sets overlap enough agree in at least
``MATCHES`` of the ``COORDINATES`` (but for about one such pair in a million),
so it is enough to look under the rarest values of each document and to skip
the ``MATCHES - 1`` most frequent ones: this keeps values that a common passage
spreads over the corpus out of the search. Agreements are then counted pair by
pair, and the pairs that remain are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import words
from shelfcast.llm.graph import components
from shelfcast.llm.shared import cut, in_batches, rows_with_ids

SHINGLE_WORDS = 5
COORDINATES = 64
MATCHES = 31
#: Documents are linked when 100 * intersection >= SIMILARITY * union.
SIMILARITY = 75
#: Shingles that one task compares at a time; larger candidate groups are split into blocks.
BLOCK_SHINGLES = 4_000_000

FACTORS = words.mixed(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of minima for each of the sets, none of which may be empty."""
    members = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    return np.stack([np.minimum.reduceat(words.mixed(members * f) if f == 1 else members * f, starts) for f in FACTORS], 1)


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per document the size of its set, two sums that identify the set, and its posting keys."""
    for batch in batches:
        for first, texts in words.groups(batch["text"]):
            sets = words.shingle_sets(texts, SHINGLE_WORDS)
            full = [i for i, s in enumerate(sets) if len(s)]
            keys = [None] * len(sets)
            if full:
                coordinate = np.arange(COORDINATES, dtype=np.uint64)
                for i, row in zip(full, words.mixed(signatures([sets[i] for i in full]) + coordinate).view(np.int64)):
                    keys[i] = row
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].iloc[first : first + len(texts)].to_numpy(),
                "n_shingles": [len(s) for s in sets],
                "sum_a": [int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets],
                "sum_b": [int(words.mixed(s).sum(dtype=np.uint64).view(np.int64)) for s in sets],
                "postings": keys})


def _shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first, texts in words.groups(batch["text"]):
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].iloc[first : first + len(texts)].to_numpy(),
                "shingles": [s.tobytes() for s in words.shingle_sets(texts, SHINGLE_WORDS)]})


def _links_within(ids: np.ndarray, parts: np.ndarray, active: np.ndarray, main: np.ndarray,
                  sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that join the parts of one group as far as similar documents join them.

    Each ``active`` document is compared with all others, unless one certain part
    already holds it: every missing link has an end outside that part. Where all
    documents are active, this is the largest part. Otherwise it is the part of
    the ``main`` documents, which start no comparison in any cell of the group;
    without such documents here, every active one is compared.
    """
    _, part = np.unique(parts, return_inverse=True)
    signature = signatures(sets)
    sizes = np.array([len(s) for s in sets])
    todo, links = active.copy(), []
    while True:
        if active.all():
            settled = np.bincount(part).argmax()
        else:
            settled = part[main.argmax()] if main.any() else -1
        outside = np.flatnonzero(todo & (part != settled))
        if not links and len(outside) == len(ids) - 1:
            outside = np.flatnonzero(todo)
        if not len(outside):
            return links
        i = outside[0]
        todo[i] = False
        others = np.flatnonzero((part != part[i]) & ((signature == signature[i]).sum(1) >= MATCHES))
        if len(others):
            members = np.concatenate([sets[j] for j in others])
            at = np.minimum(np.searchsorted(sets[i], members), sizes[i] - 1)
            shared = np.add.reduceat((sets[i][at] == members).astype(np.int64), np.cumsum([0, *sizes[others][:-1]]))
            for j in others[100 * shared >= SIMILARITY * (sizes[i] + sizes[others] - shared)]:
                if part[i] != part[j]:
                    links.append((ids[i], ids[j]))
                    part[part == part[j]] = part[i]


def _cell_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links of every cell; rows arrive ordered by cell."""
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        found, cells = [], rows["cell"].to_numpy()
        for own in np.split(np.arange(len(rows)), np.flatnonzero(cells[1:] != cells[:-1]) + 1):
            if len(own) > 1:
                group = rows.iloc[own]
                found += _links_within(group["doc_id"].to_numpy(), group["part"].to_numpy(), group["active"].to_numpy(),
                                       group["main"].to_numpy(), [np.frombuffer(s, np.uint64) for s in group["shingles"]])
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if len(rows):
            whole = (rows["cell"] != rows["cell"].iloc[-1]).to_numpy()
            rest = rows[~whole]
            yield links(rows[whole])
    if rest is not None:
        yield links(rest)


def _links(rows: DataFrame) -> DataFrame:
    """Compare the documents of each ``cell``; gives a link table that holds no more links than rows."""
    return (rows.select("cell", "doc_id", "part", "active", "main", "shingles").repartition("cell").sortWithinPartitions("cell")
            .mapInPandas(_cell_links, "a bigint, b bigint"))


def _candidate_groups(sketches: DataFrame) -> DataFrame:
    """``doc_id, cluster``: documents that similar ones are sure to share a cluster with."""
    postings = sketches.select("doc_id", F.explode("postings").alias("posting"))
    shared = postings.groupBy("posting").agg(F.count("*").alias("holders")).where("holders > 1")
    rarest = (postings.join(shared, "posting").groupBy("doc_id")
              .agg(F.sort_array(F.collect_list(F.struct("holders", "posting"))).alias("shared"))  # COORDINATES at most
              .where(F.size("shared") >= MATCHES)
              .select("doc_id", F.explode(F.expr(f"slice(shared, 1, size(shared) - {MATCHES - 1})")).alias("s"))
              .select("doc_id", "s.posting"))
    rarest = cut(rarest)
    first = rarest.groupBy("posting").agg(F.min("doc_id").alias("a"))
    found = components(rarest.join(first, "posting").select("a", F.col("doc_id").alias("b")))
    return cut(found.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster")).unionByName(
        found.select(F.col("component").alias("doc_id"), F.col("component").alias("cluster")).distinct()))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Documents are linked when their sets of five-word shingles overlap by at
    least 75 %. ``component_id`` is the smallest id that links lead to, the
    document's own included. Words are separated by white space; A-Z is
    lower-cased. A text of one to four words has its whole sequence as its only
    shingle. Null, empty and blank texts have an empty set and are linked with
    nothing. Other columns are ignored; an empty table gives no rows.
    """
    texts = in_batches(docs).select("doc_id", "text")
    sketches = cut(texts.mapInPandas(
        _sketches, "doc_id bigint, n_shingles bigint, sum_a bigint, sum_b bigint, postings array<bigint>"))
    # Equal sets are one entry of the index, however many documents share them.
    identity = ["n_shingles", "sum_a", "sum_b"]
    first = sketches.where("n_shingles > 0").groupBy(*identity).agg(F.min("doc_id").alias("first_id"))
    classes = cut(sketches.drop("postings").join(first, identity, "left")
                  .select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id")))
    entries = classes.where("doc_id = first_id")
    groups = _candidate_groups(rows_with_ids(sketches.where("n_shingles > 0"), entries))
    links = _group_links(texts, groups.join(entries.select("doc_id", "n_shingles"), "doc_id"))
    joined = components(links)
    return (classes.join(joined, classes["first_id"] == joined["node"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id")))


def _group_links(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Confirmed links between the documents of each candidate group."""
    blocks = groups.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    groups = cut(groups.join(blocks, "cluster"))
    sets = rows_with_ids(texts, groups).mapInPandas(_shingles, "doc_id bigint, shingles binary")
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    links = cut(_links(sets.join(groups, "doc_id").select(
        F.struct("cluster", block.alias("block"), F.lit(0).alias("outer")).alias("cell"), "doc_id",
        F.col("doc_id").alias("part"), F.lit(True).alias("active"), F.lit(False).alias("main"), "shingles")))
    large = groups.where("blocks > 1")
    if large.isEmpty():
        return links
    # A group of several blocks has one large part by now. Documents outside of it
    # meet every block; its own documents need no comparison with each other.
    joined = components(links)
    parts = large.join(joined, large["doc_id"] == joined["node"], "left").select(
        "doc_id", "cluster", "n_shingles", "blocks", F.coalesce("component", "doc_id").alias("part"))
    main = (parts.groupBy("cluster", "part").count().groupBy("cluster").agg(F.max_by("part", F.struct("count", "part")).alias("main_part")))
    parts = parts.join(main, "cluster").withColumn("main", F.col("part") == F.col("main_part")).withColumn("active", ~F.col("main"))
    outer = parts.where("active").groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("outers"))
    parts = cut(parts.join(outer, "cluster"))
    sets = rows_with_ids(texts, parts).mapInPandas(_shingles, "doc_id bigint, shingles binary").join(parts, "doc_id")
    own_outer = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("outers"))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    inner = sets.withColumn("outer", every("outers")).withColumn("block", block).withColumn("active", F.lit(False))
    outside = sets.where("active").withColumn("block", every("blocks")).withColumn("outer", own_outer)
    cells = inner.unionByName(outside).withColumn("cell", F.struct("cluster", "block", "outer"))
    return links.unionByName(_links(cells))
