"""One row per key, chosen by an ordering, in a single shuffle.

``row_number() = 1`` over the key lets Spark insert a partial window-group limit
before the exchange, so every map task forwards at most one row per key: a key
holding a large share of all rows is cut down before it reaches a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_digest(columns: Sequence[str]) -> list[Column]:
    """Two 64-bit hashes, digest_1 and digest_2, that stand for the values of some columns;
    NULL is a value."""
    values = [*columns, *[F.col(c).isNull() for c in columns]]
    return [F.xxhash64(F.lit(seed), *values).alias(f"digest_{seed}") for seed in (1, 2)]


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], largest: bool, columns: Sequence[str] | None) -> DataFrame:
    wanted = list(columns or df.columns)
    rest = [c for c in wanted if c not in keys and c not in order]
    # NULL counts as the smallest value; remaining columns break ties, so exact
    # copies collapse and the choice never depends on row order.
    if largest:
        ordering = [F.col(c).desc_nulls_last() for c in [*order, *rest]]
    else:
        ordering = [F.col(c).asc_nulls_first() for c in [*order, *rest]]
    rn = F.row_number().over(Window.partitionBy(*keys).orderBy(*ordering))
    return df.select(*wanted).withColumn("_rn", rn).filter(F.col("_rn") == 1).drop("_rn")


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Per key, the row with the largest ``order`` values (NULL counts as smallest);
    remaining ties are broken by the other columns."""
    return _pick(df, keys, order, True, columns)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Per key, the row with the smallest ``order`` values (NULL counts as smallest)."""
    return _pick(df, keys, order, False, columns)
