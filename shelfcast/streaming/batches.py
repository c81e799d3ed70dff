"""Tables that streams fill batch by batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def write_batch(rows: DataFrame, table: str, number: int) -> None:
    """Write a batch's rows to its own folder of ``table``; a batch that is replayed after a failure overwrites it."""
    rows.write.mode("overwrite").parquet(f"{table}/batch={number}")


def store_batches(stream: DataFrame, prepare: Callable[[DataFrame], DataFrame], table: str, checkpoint: str) -> None:
    """Add what ``prepare`` makes of each new batch of ``stream`` to ``table``, until everything landed is processed."""
    # An empty entry gives the table its columns before anything lands.
    write_batch(prepare(stream.sparkSession.createDataFrame([], stream.schema)), table, -1)
    (stream.writeStream.foreachBatch(lambda rows, number: write_batch(prepare(rows), table, number))
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
