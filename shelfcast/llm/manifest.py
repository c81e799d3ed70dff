"""A Merkle manifest of a table of documents: one digest that stands for all of them, and a proof for each.

Every source has a tree over its documents in the order of their ids; a tree
over the sources' digests joins them. Nodes are numbered from 0 on each level,
and every ``FANOUT`` consecutive ones form a run with one parent. Windows over
these runs supply a node's siblings from rows before and after it, so no task
ever holds more of a tree than a few runs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.shared import cut

FANOUT = 16
#: The parts of a document that its leaf covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Siblings before and after a node, as one text each, for every level from the node to the root.
STEPS = "array<struct<before:string,after:string>>"


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def leaf(values: Iterable[Column]) -> Column:
    """The digest of values that are each written as their length in bytes, a colon and the value, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """The rows with ``place``, their number from 0 within their ``tree``, and ``size``, the tree's number of rows.

    The rows are sorted over all tasks; each task numbers its own, and a small
    table of counts tells where each task's share of a tree begins.
    """
    ranges = cut(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                 .withColumn("task", F.spark_partition_id())
                 .withColumn("row", F.monotonically_increasing_id()))
    tree = Window.partitionBy("tree")
    before = F.sum("held").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    shares = (ranges.groupBy("tree", "task").agg(F.count("*").alias("held"), F.min("row").alias("first"))
              .select("tree", "task", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                      F.sum("held").over(tree).alias("size")))
    return (ranges.join(shares, ["tree", "task"]).withColumn("place", F.col("row") + F.col("shift"))
            .drop("task", "row", "shift"))


def _siblings(nodes: DataFrame) -> DataFrame:
    """The nodes with ``run``, their parent's place, and ``before`` and ``after``, the digests of the run's other nodes."""
    run = F.floor(F.col("place") / FANOUT)
    slot = F.col("place") % FANOUT
    length = F.least(F.lit(FANOUT), F.col("size") - run * FANOUT)
    near = Window.partitionBy("tree", "run").orderBy("place")
    nothing = F.lit("")
    before = [F.when(slot >= k, F.lag("node", k).over(near)).otherwise(nothing) for k in range(FANOUT - 1, 0, -1)]
    after = [F.when(slot + k < length, F.lead("node", k).over(near)).otherwise(nothing) for k in range(1, FANOUT)]
    return nodes.withColumn("run", run).withColumns({"before": F.concat(*before), "after": F.concat(*after)})


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes ``tree, place, size, node`` of every level; a tree's last level has its root alone."""
    levels = [leaves.select("tree", "place", "size", "node")]
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        # The first child of a run has all the others after it.
        parents = _siblings(levels[-1].where("size > 1")).where(F.col("place") % FANOUT == 0)
        levels.append(cut(parents.select("tree", F.col("run").alias("place"), F.ceil(F.col("size") / FANOUT).alias("size"),
                                         digest(F.concat("node", "after")).alias("node"))))
        largest = -(-largest // FANOUT)
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    roots = levels[0].where("size = 1")
    for nodes in levels[1:]:
        roots = roots.unionByName(nodes.where("size = 1"))
    return roots.select("tree", F.col("node").alias("root"))


def _with_steps(levels: list[DataFrame], tops: DataFrame, keep: DataFrame) -> DataFrame:
    """The leaves ``keep`` with the columns of ``tops`` for their tree, and with all levels below added to ``steps``.

    ``tops`` has one row per tree. From the top down, each node passes its steps
    on to its children, so that joins go by run and never by tree alone.
    """
    found = None
    for nodes in [*levels[:0:-1], keep]:
        own = nodes.where("size = 1").join(tops, "tree")
        if found is not None:
            above = found.select("tree", F.col("place").alias("run"), *[c for c in tops.columns if c != "tree"])
            step = F.array(F.struct("before", "after"))
            lower = _siblings(nodes.where("size > 1")).join(above, ["tree", "run"])
            own = own.unionByName(lower.withColumn("steps", F.concat(step, "steps")).drop("run", "before", "after"))
        found = own if nodes is keep else cut(own)
    return found


def manifest(docs: DataFrame, tampered: Column | None = None) -> DataFrame:
    """``doc_id, leaf, subroot, root, proof, folded_root`` for every document.

    ``leaf`` covers the document's id, source, language, length and text;
    ``subroot`` its source's documents and ``root`` all of them. ``proof`` is the
    digest of all siblings on the way from leaf to root. ``folded_root`` is what
    leaf and siblings give when they are hashed upwards again; it equals ``root``
    unless the text has changed.

    Where ``tampered`` holds, the text's letters A-Z are lower-cased before that
    check, as a trial of it. Null values differ from empty ones. Rows that share
    an id are leaves of their own, in the order of their digests; a null id
    stands first. Other columns are ignored, and an empty table gives no rows.
    """
    changed = F.lit(False) if tampered is None else F.coalesce(tampered, F.lit(False))
    other = leaf([F.translate(F.col(c), UPPER, UPPER.lower()) if c == "text" else F.col(c) for c in FIELDS])
    # A prefix keeps sources in bytewise order and leaves the empty text for null, the first of all.
    leaves = cut(docs.select("doc_id", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"),
                             leaf([F.col(c) for c in FIELDS]).alias("node"), F.when(changed, other).alias("changed")))
    leaves = cut(numbered(leaves, ["doc_id", "node"]))
    levels = _levels(leaves)

    sources = _roots(levels).select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("root").alias("node"))
    sources = cut(numbered(sources, ["source"]))
    upper = _levels(sources)
    top = _roots(upper).withColumn("steps", F.array().cast(STEPS))
    subroots = cut(_with_steps(upper, top, sources).select(F.col("source").alias("tree"), F.col("node").alias("subroot"), "root", "steps"))

    found = _with_steps(levels, subroots, leaves)
    siblings = F.array_join(F.transform("steps", lambda s: F.concat(s["before"], s["after"])), "")
    folded = F.aggregate("steps", F.coalesce("changed", "node"), lambda node, s: digest(F.concat(s["before"], node, s["after"])))
    return found.select("doc_id", F.col("node").alias("leaf"), "subroot", "root", digest(siblings).alias("proof"),
                        folded.alias("folded_root"))
