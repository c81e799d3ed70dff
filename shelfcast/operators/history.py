"""Series ordering and history features of store-product series.

A series is all merged lines of one (store_id, sku_id) with non-null keys
and order date, in series order: order_date, primary feed before
supplement, then source id. Windows count lines, not days.

Scale design. A hot series (a flagship store's best seller) can hold a large
share of all lines, so no step puts a whole series into one task:

* the line number (``seq_no``) is the number of lines in earlier quarters, from a
  small per-(series, quarter) count table, plus the rank within the quarter; the
  window holds only one quarter of a series;
* the lagged means run over fixed-size chunks of the numbered series; each
  chunk also receives the last ``max window`` lines of the chunk before it as
  read-only context, so every frame sees its full history;
* profiles and recent means are map-side partial aggregates or partial
  top-k (``WindowGroupLimit``), so a series ships at most a few rows per
  input partition before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.config import HIST_LONG, HIST_SHORT, RECENT_LINES
from shelfcast.operators.orders import feed_rank

SERIES = ("store_id", "sku_id")
CHUNK_ROWS = 1 << 20


def series_lines(merged: DataFrame) -> DataFrame:
    """Merged lines that belong to a series: store, product and order date all present."""
    return merged.where(F.col("store_id").isNotNull() & F.col("sku_id").isNotNull()
                        & F.col("order_date").isNotNull())


def _order_key() -> list[Column]:
    return [F.col("order_date"), feed_rank(F.col("feed")), F.col("source_id")]


def sequence_orders(merged: DataFrame) -> DataFrame:
    """Series lines with ``seq_no`` 1, 2, ... in series order; other columns kept.

    Exact repeats take consecutive numbers. Two shuffles, each bounded by a
    quarter of a series, never by a whole series.
    """
    # Most series have few lines a day, so counts by day would be nearly as many as the lines.
    lines = series_lines(merged).withColumn("_quarter", F.trunc("order_date", "quarter"))
    counts = lines.groupBy(*SERIES, "_quarter").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*SERIES).orderBy("_quarter").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(*SERIES, "_quarter", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    in_quarter = Window.partitionBy(*SERIES, "_quarter").orderBy(*_order_key())
    return (lines.join(counts, [*SERIES, "_quarter"])
            .withColumn("seq_no", (F.col("_before") + F.row_number().over(in_quarter)).cast("bigint"))
            .drop("_quarter", "_before"))


def lagged_means(numbered: DataFrame,
                 specs: tuple[tuple[str, int, int], ...] = (
                     ("hist_avg_90d", *HIST_SHORT), ("hist_avg_180d", *HIST_LONG)),
                 chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Mean qty of the preceding ``n`` lines of the series (not the line itself).

    ``specs`` holds (column, n, minimum lines); fewer earlier lines than the
    minimum give NULL. Input needs ``seq_no`` (see ``sequence_orders``).
    """
    context = max(n for _, n, _ in specs)
    if chunk_rows <= context:
        raise ValueError("chunk_rows must exceed the longest window")
    pos = F.col("seq_no") - 1
    chunk = F.floor(pos / chunk_rows).cast("bigint")
    tail = (pos % chunk_rows) >= (chunk_rows - context)
    rows = numbered.withColumn("_home", chunk).withColumn(
        "_chunk", F.explode(F.when(tail, F.array(chunk, chunk + 1)).otherwise(F.array(chunk))))
    w = Window.partitionBy(*SERIES, "_chunk").orderBy("seq_no")
    # Spark goes through the whole frame again for every line, so long frames are put together from short runs of lines,
    # and frames that are a multiple of the one before from that one.
    # No run reaches beyond the frame: one huge quantity can't spoil the means of lines far after it.
    sizes = sorted({n for _, n, _ in specs})
    shorter = {n: before for before, n in zip(sizes, sizes[1:]) if n % before == 0}
    plain = [n for n in sizes if n not in shorter]
    step = min(range(1, context + 1), key=lambda run: run + sum(n // run + n % run for n in plain))
    sums = {f"_sum_{run}": F.sum("qty").over(w.rowsBetween(1 - run, 0)) for run in {step, *(n % step for n in plain)} - {0}}
    sums["_count"] = F.count("qty").over(w.rowsBetween(Window.unboundedPreceding, 0))

    def at(name: str, back: int) -> Column:
        return F.coalesce(F.lag(name, back).over(w), F.lit(0))

    def before(lines: int) -> Column:
        rest = lines % step
        parts = [at(f"_sum_{step}", start) for start in range(1, lines - rest + 1, step)]
        if rest:
            parts.append(at(f"_sum_{rest}", lines - rest + 1))
        return reduce(Column.__add__, parts)

    rows = rows.withColumns(sums)
    totals = {f"_before_{n}": before(n) for n in plain}
    counts = {f"_n_{n}": at("_count", 1) - at("_count", n + 1) for n in sizes}
    rows = rows.withColumns({**totals, **counts})
    for n, part in shorter.items():
        name = f"_before_{part}"
        totals[f"_before_{n}"] = reduce(Column.__add__, [at(name, start) for start in range(part, n, part)], F.col(name))
        rows = rows.withColumn(f"_before_{n}", totals[f"_before_{n}"])
    rows = rows.withColumns({name: F.when(F.col(f"_n_{n}") >= least, F.col(f"_before_{n}") / F.col(f"_n_{n}")) for name, n, least in specs})
    return rows.where(F.col("_chunk") == F.col("_home")).drop("_home", "_chunk", *sums, *totals, *counts)


def history_features(merged: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """All merged lines with seq_no and both lagged means; NULL for lines outside a series."""
    numbered = lagged_means(sequence_orders(merged), chunk_rows=chunk_rows)
    outside = merged.where(F.col("store_id").isNull() | F.col("sku_id").isNull()
                           | F.col("order_date").isNull())
    return numbered.unionByName(outside, allowMissingColumns=True)


def global_mean(merged: DataFrame) -> DataFrame:
    """One row: mean qty over every merged line, and the number of lines."""
    return merged.agg(F.avg("qty").alias("global_mean"), F.count(F.lit(1)).alias("n_lines"))


def global_mean_value(merged: DataFrame) -> Column:
    """The global mean as a scalar subquery column (no join, no driver round trip)."""
    return merged.agg(F.avg("qty")).scalar()


def impute_history(df: DataFrame, fallback: Column,
                   columns: tuple[str, ...] = ("hist_avg_90d", "hist_avg_180d")) -> DataFrame:
    """Replace NULL history means with ``fallback`` (the global mean)."""
    return df.withColumns({c: F.coalesce(F.col(c), fallback) for c in columns})


def _first_known(col: str) -> Column:
    key = F.struct(*_order_key())
    return F.min_by(F.col(col), F.when(F.col(col).isNotNull(), key))


def series_profile(merged: DataFrame) -> DataFrame:
    """Per series: first non-null name and unit (independently), mean qty and line count."""
    return (series_lines(merged).groupBy(*SERIES)
            .agg(_first_known("sku_name").alias("sku_name"), _first_known("unit").alias("unit"),
                 F.avg("qty").alias("mean_qty"), F.count(F.lit(1)).alias("n_lines")))


def recent_mean(merged: DataFrame, lines: int = RECENT_LINES) -> DataFrame:
    """Mean qty of each series' last ``lines`` lines (all when fewer), latest included."""
    latest = Window.partitionBy(*SERIES).orderBy(*[c.desc() for c in _order_key()])
    return (series_lines(merged).select(*SERIES, "qty", "feed", "source_id", "order_date")
            .withColumn("_r", F.row_number().over(latest))
            .where(F.col("_r") <= lines)
            .groupBy(*SERIES).agg(F.avg("qty").alias("recent_mean")))


def next_orders(events: DataFrame, merged: DataFrame) -> DataFrame:
    """Events (``store_id, sku_id, day, ...``) with ``next_qty``, the quantity of the series' first line after that day.

    Null where no later line exists. Lines are reduced to the first of each day
    before they meet the events, so a series' window is bounded by the calendar
    and its events.
    """
    first = (series_lines(merged).groupBy(*SERIES, F.to_date("order_date").alias("day"))
             .agg(F.min_by("qty", F.struct(*_order_key())).alias("_qty")).withColumn("_line", F.lit(1)))
    both = events.withColumn("_line", F.lit(0)).unionByName(first, allowMissingColumns=True)
    # From the latest day backwards, with events ahead of their own day's line, the last quantity seen is the next one.
    later = Window.partitionBy(*SERIES).orderBy(F.desc("day"), "_line").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return both.withColumn("next_qty", F.last("_qty", ignorenulls=True).over(later)).where("_line = 0").drop("_line", "_qty")
