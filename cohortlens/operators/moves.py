"""Moving wide rows between tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Control characters that hardly occur in a text; where one does, it is escaped. The escape
# alone stands for NULL.
BREAK, ESCAPE = "\x1f", "\x1e"


def _packed(text: str) -> Column:
    escaped = F.replace(F.replace(F.col(text), F.lit(ESCAPE), F.lit(ESCAPE + "0")), F.lit(BREAK), F.lit(ESCAPE + "1"))
    return F.coalesce(escaped, F.lit(ESCAPE))


def _unpacked(part: Column) -> Column:
    text = F.replace(F.replace(part, F.lit(ESCAPE + "1"), F.lit(BREAK)), F.lit(ESCAPE + "0"), F.lit(ESCAPE))
    return F.when(part != ESCAPE, text)


def repartition_wide(df: DataFrame, partitions: int, *keys: str) -> DataFrame:
    """``df.repartition(partitions, *keys)`` for rows with many short texts, with less to shuffle:
    the texts travel as one. As columns, each adds its place and length to every row, and these
    hardly compress."""
    texts = [f.name for f in df.schema if isinstance(f.dataType, T.StringType) and f.name not in keys]
    if not texts:
        return df.repartition(partitions, *keys)
    others = [c for c in df.columns if c not in texts]
    moved = df.select(*others, F.concat_ws(BREAK, *map(_packed, texts)).alias("_texts")).repartition(partitions, *keys)
    parts = moved.withColumn("_texts", F.split("_texts", BREAK, -1))
    return parts.select(*[_unpacked(F.col("_texts")[texts.index(c)]).alias(c) if c in texts else c for c in df.columns])
