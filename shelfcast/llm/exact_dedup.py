"""Exact de-duplication of documents with a stateful stream.

Fingerprints of arriving documents flow through a streaming aggregation whose
state lies on disk (RocksDB) and never expires. For each content digest the
state retains the group's size, the largest document id and where that
document's content can be read. A digest that was seen before is a hit; hits
are confirmed on the full text before two documents count as copies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.shared import cut, rows_with_ids, text_of

STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Each partition's store would otherwise reserve several MB of disk ahead of its data.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def deduplicate(docs: DataFrame, store: str, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One decision per document: ``doc_id, keep_id, group_size, kept, digest, keep_locator``.

    Documents are copies when their whole texts are equal without any change;
    null counts as the empty text. Of a group of copies the row with the
    largest ``doc_id`` stays. ``keep_locator`` names the file that holds the
    kept document, or is empty for rows that come from no file. An empty table
    gives no rows; other columns are ignored.

    ``store`` is a folder on shared storage. It keeps the stream's state: a
    later call with the same folder and the table grown by new documents only
    processes the new ones.
    """
    spark = docs.sparkSession
    arrivals = f"{store}/arrivals"
    prints = docs.select("doc_id", digest(text_of(docs)).alias("digest"), F.input_file_name().alias("locator"))
    seen = _table(docs, arrivals)
    if seen is not None:
        prints = prints.join(seen.select("doc_id"), "doc_id", "left_anti")
    prints.write.mode("append").parquet(arrivals)
    _advance(docs, store)

    # Sizes and largest ids only ever grow, so the largest value is the newest one.
    groups = (spark.read.parquet(f"{store}/groups").groupBy("digest")
              .agg(F.max("group_size").alias("group_size"), F.max("keep_id").alias("keep_id"),
                   F.max_by("keep_locator", "keep_id").alias("keep_locator")))
    decided = cut(spark.read.parquet(arrivals).drop("locator").join(groups, "digest"))
    decided = _confirmed(docs, decided, digest)
    return decided.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                          "digest", "keep_locator")


def _table(docs: DataFrame, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    spark = docs.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    exists = folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)
    return spark.read.parquet(path) if exists else None


def _advance(docs: DataFrame, store: str) -> None:
    """Run the stream over all arrivals that it has not processed yet."""
    spark = docs.sparkSession
    before = {key: spark.conf.get(key, None) for key in STATE_CONF}
    for key, value in STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        arrivals = spark.readStream.schema(spark.read.parquet(f"{store}/arrivals").schema).parquet(f"{store}/arrivals")
        groups = arrivals.groupBy("digest").agg(
            F.count("*").alias("group_size"), F.max("doc_id").alias("keep_id"),
            F.max_by("locator", "doc_id").alias("keep_locator"))
        # A batch that is replayed after a failure overwrites its own folder.
        (groups.writeStream.outputMode("update").option("checkpointLocation", f"{store}/state")
         .foreachBatch(lambda changed, n: changed.write.mode("overwrite").parquet(f"{store}/groups/batch={n}"))
         .trigger(availableNow=True).start().awaitTermination())
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _confirmed(docs: DataFrame, decided: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """The decisions, with groups split wherever equal digests hide different texts."""
    hits = rows_with_ids(docs, decided.where("group_size > 1").select("doc_id"))
    contents = hits.select("doc_id", text_of(hits).alias("text")).withColumn("digest", digest(F.col("text")))
    # Grouping by the text itself compares full bytes; copies merge before they are sent.
    clashing = cut(contents.groupBy("digest", "text").agg(F.lit(1).alias("one"))
                   .groupBy("digest").count().where("count > 1").select("digest"))
    if clashing.isEmpty():
        return decided
    texts = contents.join(clashing, "digest", "left_semi")
    groups = texts.groupBy("digest", "text").agg(F.count("*").alias("group_size"), F.max("doc_id").alias("keep_id"))
    split = texts.join(groups, ["digest", "text"]).select("digest", "doc_id", "group_size", "keep_id")
    places = decided.select(F.col("doc_id").alias("keep_id"), "digest")
    return (decided.join(clashing, "digest", "left_anti")
            .unionByName(split.join(places, ["digest", "keep_id"]).withColumn("keep_locator", F.lit(None).cast("string"))))
