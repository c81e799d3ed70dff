"""Streaming ingestion of the primary order feed and per-store daily totals.

The feed lands as files. Re-delivered lines repeat a line_id with identical
values, including ``loaded_at``, so a ledger of the line ids of each load month
tells copies exactly: a batch looks up only the load months that it holds, however
late or out of order its files land. Lateness of the order day plays no part
either.

Every batch writes folders of its own, which a replay overwrites, and progress
lives in the query's checkpoint: restarts neither lose nor repeat lines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.operators.orders import CLEAN_COLUMNS, line_problem
from shelfcast.sources.schemas import ORDER_LINES
from shelfcast.streaming.batches import write_batch

#: Load month of lines without a load time.
NO_MONTH = "1970-01-01"
LEDGER_SCHEMA = "line_id bigint, load_month date, batch_id bigint"


def order_line_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed order-line files as a stream, oldest file first, with the declared schema."""
    reader = spark.readStream.schema(ORDER_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def without_copies(lines: DataFrame) -> DataFrame:
    """One row per ``line_id``.

    Lines are dealt out by id first. Otherwise Spark sorts all that a task has
    read, which a large landed file makes too much for its memory.
    """
    return lines.repartition("line_id").dropDuplicates(["line_id"])


def _for_new_lines(spark: SparkSession, source: str, progress: str, files_per_batch: int | None,
                   write: Callable[[DataFrame, int], None]) -> None:
    """Call ``write`` with the lines of each batch of landed files that no earlier batch held, and its number.

    Runs until every landed file is processed; ``progress`` keeps the ledger and
    the stream's checkpoint.
    """
    ledger = f"{progress}/ledger"

    def step(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        lines = batch.withColumn("load_month", F.coalesce(F.trunc("loaded_at", "month"), F.lit(NO_MONTH).cast("date")))
        months = [r["load_month"] for r in lines.select("load_month").distinct().collect()]
        seen = (session.read.schema(LEDGER_SCHEMA).parquet(ledger)
                .where(F.col("load_month").isin(months) & (F.col("batch_id") < batch_id)))
        new = without_copies(lines).join(seen.select("line_id"), "line_id", "left_anti").persist()
        try:
            write(new.drop("load_month"), batch_id)
            # Last, so that a batch that fails before this finds its lines new again.
            (new.select("line_id", "load_month").repartition("load_month").write.mode("overwrite")
             .partitionBy("load_month").parquet(f"{ledger}/batch_id={batch_id}"))
        finally:
            new.unpersist()

    # An empty entry gives the first batch a ledger to read.
    spark.createDataFrame([], "line_id bigint").write.mode("overwrite").parquet(f"{ledger}/batch_id=-1/load_month={NO_MONTH}")
    (order_line_stream(spark, source, files_per_batch).writeStream.foreachBatch(step)
     .option("checkpointLocation", f"{progress}/checkpoint").trigger(availableNow=True).start().awaitTermination())


def ingest_order_lines(spark: SparkSession, source: str, table: str, quarantine: str, progress: str,
                       files_per_batch: int | None = None) -> None:
    """Add newly landed valid lines to ``table`` (by batch and order_day), the rest with its problem to ``quarantine``."""
    def write(new: DataFrame, batch_id: int) -> None:
        tagged = new.withColumn("problem", line_problem())
        clean = tagged.where(F.col("problem").isNull()).withColumn("order_day", F.to_date("order_date"))
        # Ranges give a day few files, and split a day that holds most of the batch.
        tasks = new.sparkSession.sparkContext.defaultParallelism
        (clean.select(*CLEAN_COLUMNS).repartitionByRange(tasks, "order_day", F.xxhash64("line_id")).write.mode("overwrite")
         .partitionBy("order_day").parquet(f"{table}/batch_id={batch_id}"))
        tagged.where(F.col("problem").isNotNull()).write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")

    _for_new_lines(spark, source, progress, files_per_batch, write)


def read_clean_lines(spark: SparkSession, table: str) -> DataFrame:
    """The clean order table as written by the stream."""
    schema = T.StructType([*ORDER_LINES.fields, T.StructField("order_day", T.DateType())])
    return spark.read.schema(schema).parquet(table).select(*CLEAN_COLUMNS)


def maintain_store_day_totals(spark: SparkSession, source: str, table: str, progress: str,
                              files_per_batch: int | None = None) -> None:
    """Add the line counts and quantity totals of newly landed lines, per store and order day, to ``table``."""
    def write(new: DataFrame, batch_id: int) -> None:
        totals = (new.where(line_problem().isNull()).groupBy("store_id", F.to_date("order_date").alias("order_day"))
                  .agg(F.count("*").alias("lines"), F.sum("qty").alias("total_qty")))
        write_batch(totals, table, batch_id)

    _for_new_lines(spark, source, progress, files_per_batch, write)


def read_store_day_totals(spark: SparkSession, table: str) -> DataFrame:
    """Current totals of every store-day."""
    return (spark.read.parquet(table).groupBy("store_id", "order_day")
            .agg(F.sum("lines").alias("lines"), F.sum("total_qty").alias("total_qty")))
