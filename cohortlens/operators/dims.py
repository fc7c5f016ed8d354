"""Dimension numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_distinct(df: DataFrame, order: Sequence[Column | str], id_col: str) -> DataFrame:
    """Number the rows of a small, already distinct frame 1..N in ``order``.

    Meant for dimensions whose size is set by the domain (countries, institutions,
    devices, fields, periods); a large frame uses positions.with_global_position.
    """
    return df.withColumn(id_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
