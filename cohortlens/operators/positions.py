"""Global row positions and running totals without a single-partition window.

A window with an ``orderBy`` but no ``partitionBy`` moves every row into one task.
Instead the rows are range-partitioned on the ordering and written as a staging
table that records each row's range (``_part``); equal ordering keys always share
a range. Per-range totals (one row per range, so a bounded broadcast) give each
range its offset, and a window inside each range adds the local running value.
Because the range is a stored column, the two passes agree even if the table is
read back with a different split into tasks, and the written table survives the
loss of executors.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import shuffle_partitions, work_dir

PART = "_part"


def stage_ranges(df: DataFrame, order: Sequence[Column], folder: str | None = None, partitions: int | None = None) -> DataFrame:
    """Range-partition ``df`` on ``order``, write it with its range id and read it back."""
    spark = df.sparkSession
    n = partitions or shuffle_partitions(spark)
    path = folder or work_dir(spark, f"ranges-{uuid.uuid4().hex[:6]}")
    df.repartitionByRange(n, *order).withColumn(PART, F.spark_partition_id()).write.parquet(path)
    return spark.read.parquet(path)


def positions_from_ranges(
    staged: DataFrame,
    order: Sequence[Column],
    name: str = "position",
    weight: Column | None = None,
    total_name: str | None = None,
) -> DataFrame:
    """Running total of ``weight`` (default 1: the 1-based position) over ``order`` for a
    frame written by :func:`stage_ranges`; optionally the grand total as ``total_name``."""
    w = F.lit(1).cast("long") if weight is None else weight
    rows = staged.withColumn("_w", w)
    totals = rows.groupBy(PART).agg(F.sum("_w").alias("_total"))
    before = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        PART,
        F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"),
        F.sum("_total").over(Window.partitionBy()).alias("_grand"),
    )
    running = F.sum("_w").over(Window.partitionBy(PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = rows.join(F.broadcast(offsets), PART).withColumn(name, F.col("_offset") + running)
    if total_name:
        out = out.withColumn(total_name, F.col("_grand"))
    return out.drop(PART, "_offset", "_grand", "_w")


def with_global_position(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "position",
    weight: Column | None = None,
    total_name: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Attach the running total of ``weight`` (default 1, i.e. the 1-based row position)
    over the total order ``order``; optionally also the grand total as ``total_name``.

    ``order`` should be a total order (unique keys) for positions to be deterministic.
    """
    staged = stage_ranges(df, order, partitions=partitions)
    return positions_from_ranges(staged, order, name, weight, total_name)


def ntile_from_position(position: Column, total: Column, buckets: int) -> Column:
    """NTILE(buckets) from a 1-based position and the row count: the first
    ``total mod buckets`` groups hold one row more than the others."""
    size = F.floor(total / buckets)
    rem = total - size * buckets
    big = rem * (size + 1)
    return F.when(position <= big, F.floor((position - 1) / (size + 1)) + 1).otherwise(
        rem + F.floor((position - big - 1) / size) + 1
    ).cast("int")
