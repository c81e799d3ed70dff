"""Secret scanning with a ledger of scanned contents.

Every document version is addressed by the digest of its text. The ledger
remembers which contents were scanned with which version of each rule, so a
run scans only pairs that it has not seen, once per distinct content, and
joins the findings back to every document that holds the content.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.shared import cut, rows_with_ids, text_of


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int

    @property
    def version(self) -> str:
        """Changes whenever anything about the rule changes."""
        return hashlib.sha256(repr(self).encode()).hexdigest()[:16]


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    # A run of hex digits is matched whole, so asking for the length here finds the same runs.
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
)

LEDGER_SCHEMA = "digest string, rules array<string>, spans array<struct<start:bigint,rank:int,stop:bigint,version:string>>"


def find_spans(blobs: DataFrame, rules: list[tuple[int, Rule]]) -> DataFrame:
    """``digest, spans`` of the texts in ``digest, text`` that have any; ``rules`` come with their ranks.

    Spans are leftmost non-overlapping matches, in code points, end exclusive.
    Spark's functions return only the matches' texts, so positions are added up
    from the lengths of the pieces between them, one row for each piece.
    """
    def pieces(rank: int, rule: Rule) -> Column:
        text, pattern = F.col("text"), F.lit(rule.pattern)
        lengths = F.arrays_zip(
            F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
            F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("size"),
            F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("value"))
        ranked = F.transform(lengths, lambda p: F.struct(
            F.lit(rank).alias("rank"), p["gap"].alias("gap"), p["size"].alias("size"), (p["value"] >= rule.least).alias("counts")))
        return F.when(text.rlike(rule.pattern), ranked).otherwise(F.array().cast("array<struct<rank:int,gap:int,size:int,counts:boolean>>"))

    # Only the digest stands beside the pieces, since each piece's row repeats what does.
    rows = blobs.select("digest", F.posexplode(F.concat(*[pieces(i, r) for i, r in rules])).alias("place", "piece"))
    stop = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("digest", "rank").orderBy("place"))
    version = F.create_map(*[F.lit(x) for i, r in rules for x in (i, r.version)])[F.col("rank")]
    return (rows.select("digest", "place", "piece.*").where("size is not null").withColumn("stop", stop).where("counts")
            .groupBy("digest").agg(F.collect_list(F.struct(
                (F.col("stop") - F.col("size")).alias("start"), "rank", "stop", version.alias("version"))).alias("spans")))


def scan(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id, digest, spans`` for every document; spans ordered by start, then by the rules' order.

    A null text counts as empty, and an empty text has no spans. ``ledger`` is a
    folder on shared storage that later runs reuse; a scan that is repeated after
    a failure adds equal rows, which count once. An empty table gives no rows.
    """
    spark = docs.sparkSession
    paths = cut(docs.select("doc_id", F.sha2(text_of(docs), 256).alias("digest")))
    # An empty first entry gives the ledger its columns.
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(ledger)
    seen = (spark.read.schema(LEDGER_SCHEMA).parquet(ledger).groupBy("digest")
            .agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen")))
    current = F.array(*[F.lit(r.version) for r in rules])
    unseen = cut(paths.groupBy("digest").agg(F.max("doc_id").alias("doc_id"))
                 .join(seen, "digest", "left")
                 .select("digest", "doc_id", F.array_except(current, F.coalesce("seen", F.array().cast("array<string>"))).alias("due"))
                 .where(F.size("due") > 0))
    # There are at most as many sets of due rules as subsets of the rules.
    for (due,) in unseen.select("due").distinct().collect():
        own = unseen.where(F.col("due") == F.array(*map(F.lit, due)))
        blobs = rows_with_ids(docs, own)
        text = text_of(blobs)
        spans = find_spans(blobs.select(F.sha2(text, 256).alias("digest"), text.alias("text")),
                           [(i, r) for i, r in enumerate(rules) if r.version in due])
        # Contents count as scanned only after their spans are safe.
        spans.withColumn("rules", F.array().cast("array<string>")).write.mode("append").parquet(ledger)
        own.select("digest", F.col("due").alias("rules")).write.mode("append").parquet(ledger)
    findings = (spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where(F.size("spans") > 0)
                .groupBy("digest").agg(F.flatten(F.collect_list("spans")).alias("spans")))
    ranks = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.version, i)])
    kinds = F.create_map(*[F.lit(x) for r in rules for x in (r.version, r.kind)])
    spans = F.transform(F.filter("spans", lambda s: ranks[s["version"]].isNotNull()), lambda s: F.struct(
        s["start"].alias("start"), ranks[s["version"]].alias("rank"), s["stop"].alias("stop"), kinds[s["version"]].alias("kind")))
    findings = findings.select("digest", F.sort_array(spans).alias("spans"))
    # A scan that was repeated left equal spans, which are neighbours now.
    once = F.filter("spans", lambda s, i: (i == 0) | (s != F.get("spans", i - 1)))
    return paths.join(findings, "digest", "left").select(
        "doc_id", "digest", F.coalesce(once, F.array().cast("array<struct<start:bigint,rank:int,stop:bigint,kind:string>>")).alias("spans"))
