"""Helpers of the text operators: shared folders, lineage cuts, and filters by id."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import ensure_checkpoint_dir, output_path

#: Largest id bitmap, in bytes, that is sent to every executor.
MARKS_LIMIT = 64 << 20
BLOCK_BYTES = 4096
#: So many different labels, with a number each, are sent to every executor.
FEW_LABELS = 10_000
BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 1000


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def text_of(docs: DataFrame, column: str = "text") -> Column:
    """The text column, with null as the empty text."""
    return F.coalesce(docs[column], F.lit(""))


def in_batches(docs: DataFrame) -> DataFrame:
    """The same rows, which now reach Python workers in batches that are small even where texts are long."""
    conf = docs.sparkSession.conf
    if conf.get(BATCH_CONF, None) is None:
        conf.set(BATCH_CONF, BATCH_ROWS)
    return docs


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new folder on the storage that all executors share."""
    return output_path(spark, name, uuid.uuid4().hex)


def cut(df: DataFrame) -> DataFrame:
    """The rows, computed once and kept on shared storage, so that a lost executor costs no recomputation."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _holds(bits: Column, key: Column) -> Column:
    """Whether the bitmap of the key's block has the key's bit set."""
    position = F.bitmap_bit_position(key)
    byte = F.conv(F.hex(F.substring(bits, (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, (position % 8).cast("int")) == 1


def rows_with_ids(rows: DataFrame, ids: DataFrame, key: str = "doc_id", limit: int = MARKS_LIMIT) -> DataFrame:
    """Rows whose integer ``key`` occurs in ``ids``, without moving the rows when the ids are dense enough.

    The ids become one bitmap of 4 KB for each block of 32,768 ids. Their size
    is counted: up to ``limit`` bytes they go to every executor, so wide rows
    are filtered where they are read; beyond that, a shuffled semi join does it.
    A null key occurs nowhere.
    """
    marks = cut(ids.where(F.col(key).isNotNull())
                .groupBy(F.bitmap_bucket_number(key).alias("_id_block"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position(key)).alias("_id_bits")))
    if marks.count() * BLOCK_BYTES > limit:
        return rows.join(ids.select(key).distinct(), key, "left_semi")
    found = (F.bitmap_bucket_number(rows[key]) == marks["_id_block"]) & _holds(marks["_id_bits"], rows[key])
    return rows.join(F.broadcast(marks), found, "left_semi")


def rows_with_labels(rows: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", limit: int = MARKS_LIMIT) -> DataFrame:
    """Rows that ``labels`` names, with their ``label`` of 0 or 1, likewise by bitmaps where these are small.

    ``labels`` has every ``key`` once.
    """
    position = F.bitmap_bit_position(key)
    marks = cut(labels.groupBy(F.bitmap_bucket_number(key).alias("_id_block"))
                .agg(*[F.bitmap_construct_agg(F.when(F.col(label) == n, position)).alias(f"_id_bits_{n}") for n in (0, 1)]))
    if marks.count() * 2 * BLOCK_BYTES > limit:
        return rows.join(labels.select(key, label), key)
    found = F.when(_holds(marks["_id_bits_1"], rows[key]), 1).when(_holds(marks["_id_bits_0"], rows[key]), 0)
    return (rows.join(F.broadcast(marks), F.bitmap_bucket_number(rows[key]) == marks["_id_block"])
            .select(*[rows[c] for c in rows.columns], found.alias(label)).where(F.col(label).isNotNull()))


def sampled(rows: DataFrame, label: str, limit: int) -> DataFrame:
    """About ``limit`` rows of every value of ``label``, or all where there are fewer; the same rows each time."""
    shares = cut(rows.groupBy(label).count().select(F.col(label).alias("_label"), (F.lit(float(limit)) / F.col("count")).alias("_share")))
    few = F.broadcast(shares) if shares.count() <= FEW_LABELS else shares
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    return rows.join(few, rows[label] == few["_label"]).where(place < F.col("_share")).drop("_label", "_share")
