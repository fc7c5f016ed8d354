"""Small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.session import work_dir


MAX_BROADCAST_VALUES = 2_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage with files that outlive any executor, so what follows neither
    repeats the work nor depends on the order in which a task saw its rows."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, values: Column) -> DataFrame:
    """Mark a staged table for a broadcast join when it holds at most MAX_BROADCAST_VALUES
    ``values`` (a count for each row), some tens of megabytes. A larger one is left to a
    shuffled join."""
    total = df.agg(F.sum(values)).first()[0] or 0
    return F.broadcast(df) if total <= MAX_BROADCAST_VALUES else df


def turns_of(messages: DataFrame) -> DataFrame:
    """(conv_id, turns): every conversation's roles and texts in order, from a row (conv_id,
    turn, role, text) for each turn. Turns without a number come first; those with the same
    number are ordered by role, then text. A null role or text becomes empty."""
    filled = [F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text")]
    ordered = F.sort_array(F.collect_list(F.struct("turn", *filled)))
    return messages.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
