"""Compression of vectors into short codes: one codebook entry for each part of a vector.

Codebooks are refined by Lloyd's rounds over members that stay where they are. The parts of
all vectors lie partitioned by (position, entry, salt), the owner of a codebook entry or of a
share of it. Owners sum up their resident members, which gives the next codebook; only parts
that another entry then suits better are shuffled to their new owner. An entry with many
members has several owners, so no task holds more than a small share of all parts.

All arithmetic is on integers, so the result depends neither on the number of tasks nor on
the order in which they add up."""

from __future__ import annotations

from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from cohortlens.llm.common import staged
from cohortlens.session import shuffle_partitions

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Owners that an average shuffle partition holds at least, if parts are enough.
OWNERS_PER_PARTITION = 4


@dataclass
class VectorCodes:
    """``codes``: a row for each vector (``row``, its columns but ``embedding``; ``code``, an
    entry for each part; ``error``, the squared distance to these entries). ``codebooks``:
    for each part its entries, as integers."""

    codes: DataFrame
    codebooks: np.ndarray


def nearest_entries(points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of every point, the first of equally near ones, and its squared distance."""
    peak = int(max(np.abs(points).max(initial=0), np.abs(book).max(initial=0)))
    # Doubles are exact up to 2**53 and multiply matrices much faster than integers.
    kind = np.float64 if 4 * points.shape[1] * peak**2 < 2**53 else np.int64
    points, book = points.astype(kind), book.astype(kind)
    apart = (book**2).sum(axis=1) - 2 * (points @ book.T)
    found = apart.argmin(axis=1)
    return found, (apart[np.arange(len(points)), found] + (points**2).sum(axis=1)).astype(np.int64)


def _judge(codebooks: np.ndarray):
    """Column function (position, part) -> nearest entry and distance."""

    @arrow_udf("struct<entry: int, distance: long>")
    def judge(position: pa.Array, part: pa.Array) -> pa.Array:
        at = position.to_numpy()
        points = part.flatten().to_numpy().reshape(len(at), codebooks.shape[2])
        entry, distance = np.zeros(len(at), dtype=np.int32), np.zeros(len(at), dtype=np.int64)
        for p in np.unique(at):
            rows = at == p
            entry[rows], distance[rows] = nearest_entries(points[rows], codebooks[p])
        return pa.StructArray.from_arrays([pa.array(entry), pa.array(distance)], ["entry", "distance"])

    return judge("position", "part")


def _owners(judged: DataFrame, codebooks: np.ndarray, partitions: int) -> list[int]:
    """How many owners each entry of each codebook needs, from the members it now has. The
    driver receives one count for each entry."""
    counts = np.zeros(codebooks.shape[:2], dtype=np.int64)
    for position, entry, n in judged.groupBy("position", "found.entry").count().collect():
        counts[position, entry] = n
    most = max(1, int(counts.sum()) // (OWNERS_PER_PARTITION * partitions))
    return np.maximum(1, -(-counts // most)).ravel().tolist()


def _updated(members: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry replaced by the mean of its members, rounded down; unused ones stay."""
    # Members are summed up where they lie; one row for each entry and task is shuffled.
    totals = members.groupBy("position", "entry").agg(F.count("*"), *[F.sum(F.col("part")[i]) for i in range(codebooks.shape[2])])
    after = codebooks.copy()
    for position, entry, n, *total in totals.collect():
        after[position, entry] = [value // n for value in total]
    return after


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> VectorCodes:
    """Codes and codebooks of the ``embedding`` column, for rows with a ``vec_id``.

    Components become the integers floor(1024 * x); vectors are cut into ``parts`` equal
    pieces. The codebooks start from the vectors with the ``entries`` smallest vec_ids.

    Left out are vectors that are null, empty, hold a null or non-finite component, or have
    another length than most. A length that ``parts`` doesn't divide is filled up with zeros.
    Components so large that distances would exceed 64 bits count as the largest possible (for
    64 dimensions, 131,072). Repeated rows count as often as they stand there; those of one
    vec_id are ordered by their vectors. An empty table gives no codes and no codebooks."""
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = vectors.where(finite & (F.size("embedding") > 0))
    usual = usable.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = usual["size"] if usual else parts
    width = -(-size // parts)
    limit = float(isqrt(2**62 // (width * parts)) // 2)
    whole = F.transform(
        F.col("embedding").cast("array<double>"),
        lambda x: F.floor(F.greatest(F.least(x * SCALE, F.lit(limit)), F.lit(-limit))).cast("long"),
    )
    filled = F.concat(whole, F.array_repeat(F.lit(0).cast("long"), width * parts - size))
    others = [c for c in vectors.columns if c != "embedding"]
    kept = staged(
        usable.where(F.size("embedding") == size).select(
            F.monotonically_increasing_id().alias("at"), F.struct(*others).alias("row"), filled.alias("numbers")
        ),
        "vectors",
    )
    first = kept.orderBy(F.asc_nulls_last("row.vec_id"), "numbers").limit(entries).select("numbers").collect()
    codebooks = np.array([r["numbers"] for r in first], dtype=np.int64).reshape(len(first), parts, width).swapaxes(0, 1)
    if not first:
        return VectorCodes(kept.select("row", F.array().cast("array<int>").alias("code"), F.lit(0).cast("long").alias("error")), codebooks)

    n = shuffle_partitions(spark)
    pieces = F.array(*[F.slice("numbers", 1 + p * width, width) for p in range(parts)])
    columns = ["at", "position", "part", "entry", "salt"]
    members = kept.select("at", F.posexplode(pieces).alias("position", "part")).withColumns(
        {"entry": F.lit(-1), "salt": F.lit(0)}
    )
    held = []
    for _ in range(rounds):
        judged = members.withColumn("found", _judge(codebooks)).persist()
        owners = F.lit(_owners(judged, codebooks, n))
        owner = F.element_at(owners, F.col("position") * len(first) + F.col("entry") + 1)
        staying = judged.where("entry = found.entry").select(columns)
        moving = (
            judged.where("entry <> found.entry").withColumn("entry", F.col("found.entry"))
            .withColumn("salt", F.pmod(F.xxhash64("at"), owner).cast("int")).select(columns)
            .repartition(n, "position", "entry", "salt")
        )
        members = (moving if not held else staying.union(moving)).persist()
        codebooks = _updated(members, codebooks)
        # What the members were made from is read no more, unless an executor is lost.
        for frame in held:
            frame.unpersist()
        held = [judged, members]

    final = members.withColumn("found", _judge(codebooks)).groupBy("at").agg(
        F.array(*[F.max(F.when(F.col("position") == p, F.col("found.entry"))) for p in range(parts)]).alias("code"),
        F.sum("found.distance").alias("error"),
    )
    coded = staged(kept.select("at", "row").join(final, "at").drop("at"), "vector-codes")
    for frame in held:
        frame.unpersist()
    return VectorCodes(coded, codebooks)
