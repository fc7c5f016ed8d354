"""The institutions meant by a whole column of typed names.

Comparing every typed name with every institution would take their product. Instead an index
leads from each piece of up to three characters to the names that hold it. A typed name is
looked up by the one of its pieces that fewest institutions have, and only those are compared
with it as a whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE = 3


def _pieces(text: Column, size: int) -> Column:
    """All substrings of ``size`` characters; none where the text is shorter."""
    starts = F.sequence(F.lit(1), F.length(text) - size + 1)
    return F.when(F.length(text) >= size, F.transform(starts, lambda at: F.substring(text, at, F.lit(size)))).otherwise(
        F.array().cast("array<string>")
    )


def resolve_names(universities: DataFrame, typed: DataFrame) -> DataFrame:
    """(text, university_id, university_name, country): the institution that each distinct
    ``text`` of ``typed`` means, or nulls where it means none.

    A name that equals the text comes first, then names that contain it in any case; of several,
    the first by name, then by country. Characters are taken literally, spaces are kept, and
    null and empty texts are left out. ``universities`` has university_id, university_name and
    country."""
    texts = typed.select("text").where("text <> ''").distinct().withColumn("low", F.lower("text"))
    named = universities.select("university_id", "university_name", "country", F.lower("university_name").alias("name_low"))
    every_size = F.concat(*[_pieces(F.col("name_low"), n) for n in range(1, PIECE + 1)])
    index = named.withColumn("piece", F.explode(F.array_distinct(every_size)))
    holders = index.groupBy("piece").agg(F.count("*").alias("n"))

    own = F.when(F.length("low") < PIECE, F.array("low")).otherwise(F.array_distinct(_pieces(F.col("low"), PIECE)))
    # A piece that no institution has comes first: such a text means none.
    rarest = (
        texts.withColumn("piece", F.explode(own)).join(holders, "piece", "left")
        .groupBy("text", "low").agg(F.min_by("piece", F.struct(F.coalesce("n", F.lit(0)), "piece")).alias("piece"))
    )
    fits = rarest.join(index, "piece").where(F.contains("name_low", "low"))
    order = F.struct(F.col("university_name") != F.col("text"), "university_name", "country", "university_id")
    best = fits.groupBy("text").agg(F.min_by(F.struct("university_id", "university_name", "country"), order).alias("best"))
    return texts.select("text").join(best, "text", "left").select("text", "best.*")
