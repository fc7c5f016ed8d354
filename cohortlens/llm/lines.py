"""Line deduplication across a corpus.

A line goes when an earlier document, or an earlier place in the same document, holds the
same line or one that a single edit (a character added, removed or replaced) turns into it.

One edit leaves one half of a line untouched. So every distinct line is split into two
segments, one more than the number of edits, and indexed by its length with the hash of
each segment; it then probes the index of its own length and of lines one character
shorter with the substrings that could match there. Lines that meet are compared with a
bit-parallel edit distance in a band of the allowed width.

A segment that very many lines share would give far too many pairs. Those lines are keyed
by what remains when one character is left out: two lines are one edit apart exactly when
such a remainder agrees, so the work stays proportional to their text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cohortlens.llm.common import broadcast_if_small, staged

MIN_CHARS = 20
MAX_PAIRED = 64
LINE = ["n", "head", "tail"]
PLACE = "struct(no_id, id, doc, pos)"


def edits_within(a: str, b: str, limit: int = 1) -> bool:
    """Whether the edit distance of two texts is at most ``limit``.

    Keeps a band of 2 * limit + 1 diagonals as bit vectors of vertical differences, one
    column of ``b`` at a time, and stops as soon as the band's end can't come back."""
    if abs(len(a) - len(b)) > limit:
        return False
    if len(a) <= limit:  # the band needs a full first diagonal; a common start changes nothing
        a, b = " " * (limit + 1) + a, " " * (limit + 1) + b
    width, top = 2 * limit + 1, 1 << (2 * limit)
    ones = (1 << width) - 1
    # Bit k of the band in column j stands for row j - limit + k (rows above 0 never match).
    plus, minus, score = (ones << limit) & ones, 0, limit
    for j, char in enumerate(b):
        match = 0
        for k in range(width):
            row = j - limit + k
            if 0 <= row < len(a) and a[row] == char:
                match |= 1 << k
        diagonal = ((((match & plus) + plus) ^ plus) | match | minus) & ones
        across_plus = minus | ~(diagonal | plus) & ones
        across_minus = diagonal & plus
        # Along the band's lowest diagonal until its row leaves ``a``, then along the last row.
        if j + limit < len(a):
            score += not diagonal & top
        else:
            at = len(a) - 1 - j + limit
            score += (across_plus >> at & 1) - (across_minus >> at & 1)
        shifted = diagonal >> 1
        plus = across_minus | ~(shifted | across_plus) & ones
        minus = shifted & across_plus
        if score > 2 * limit + len(b) - len(a):
            return False
    return score <= limit


def places(docs: DataFrame) -> DataFrame:
    """Rows with an order that any run repeats: by doc_id, then by content. Rows that are
    equal in doc_id and text are the same document and get the same place."""
    return docs.select(
        F.struct("*").alias("row"), F.col("text"),
        F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.xxhash64("doc_id", "text").alias("doc"),
    )


def _segments(placed: DataFrame, min_chars: int) -> DataFrame:
    """Every line of at least ``min_chars`` characters as hashes of its two halves, and of
    the one half that differs when the line is cut as if it were one character shorter."""
    lines = placed.select("no_id", "id", "doc", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    lines = lines.withColumn("n", F.length("line")).where((F.col("n") >= min_chars) & (F.trim("line") != ""))
    half = F.floor(F.col("n") / 2).cast("int")
    return lines.select(
        "no_id", "id", "doc", "pos", "n",
        F.xxhash64(F.left("line", half)).alias("head"), F.xxhash64(F.right("line", F.col("n") - half)).alias("tail"),
        F.when(F.col("n") % 2 == 0, F.xxhash64(F.left("line", half - 1))).otherwise(F.xxhash64(F.right("line", half))).alias("shorter"),
    )


def _keys() -> Column:
    even = F.col("n") % 2 == 0
    key = lambda side, n, part, own: F.struct(F.lit(side).alias("side"), n.alias("m"), part.alias("part"), F.lit(own).alias("own"))
    less = F.col("n") - 1
    return F.array(
        key("head", F.col("n"), F.col("head"), 1), key("tail", F.col("n"), F.col("tail"), 1),
        key("head", less, F.when(even, F.col("shorter")).otherwise(F.col("head")), 0),
        key("tail", less, F.when(even, F.col("tail")).otherwise(F.col("shorter")), 0),
    )


def _remainders(batches):
    """For every line a key of the whole and one for each left-out character."""
    primes, bases = (2147483647, 2147483629), (1000003, 998244353)
    for batch in batches:
        for line, place in zip(batch["line"], batch["place"]):
            chars = np.frombuffer(line.encode("utf-32-le"), dtype="<u4").astype(np.int64) + 1
            n, whole, parts = len(chars), 0, np.zeros(len(chars), dtype=np.int64)
            for p, base in zip(primes, bases):
                powers = np.array(_powers(base, n, p), dtype=np.int64)
                before = np.concatenate(([0], np.cumsum(chars * powers % p) % p))
                after = (before[-1] - before[1:]) % p * pow(base, -1, p) % p
                whole = whole << 32 | int(before[-1])
                parts = parts << 32 | (before[:-1] + after) % p
            out = pd.DataFrame({"n": n - 1, "at": np.arange(n), "rest": parts, "whole": False})
            # A line one character shorter has this remainder as its whole.
            longer = out.assign(at=-1)
            own = pd.DataFrame({"n": [n], "at": [-1], "rest": [whole], "whole": [True]})
            keys = pd.concat([out, longer, own], ignore_index=True)
            yield keys.assign(place=[place] * len(keys))


def _powers(base: int, n: int, p: int) -> list[int]:
    powers, value = [], 1
    for _ in range(n):
        powers.append(value)
        value = value * base % p
    return powers


def _with_line(placed: DataFrame, wanted: DataFrame) -> DataFrame:
    """The text of the lines at the places in column ``place``."""
    by_doc = wanted.select("place.doc", "place").distinct().groupBy("doc").agg(F.collect_list("place").alias("places"))
    by_doc = broadcast_if_small(staged(by_doc, "line-places"), F.size("places"))
    texts = placed.select("doc", "text").join(by_doc, "doc").select(F.split("text", "\n").alias("lines"), F.explode("places").alias("place"))
    return texts.select("place", F.element_at("lines", F.col("place.pos") + 1).alias("line")).distinct()


def _near_copies(placed: DataFrame, distinct: DataFrame) -> DataFrame:
    """Places of distinct lines that are one edit away from an earlier line."""
    keyed = distinct.select("place", F.explode(_keys()).alias("key")).select("place", "key.*")
    shared = keyed.groupBy("side", "m", "part").agg(F.count("*").alias("together"), F.sum("own").alias("owners")).where("together > 1 and owners > 0")
    members = staged(keyed.join(shared.drop("owners"), ["side", "m", "part"]), "line-segments")

    few = members.where(F.col("together") <= MAX_PAIRED)
    index = few.where("own = 1").select("side", "m", "part", F.col("place").alias("a"))
    probe = few.select("side", "m", "part", "own", F.col("place").alias("b"))
    pairs = index.join(probe, ["side", "m", "part"]).where("a < b or (own = 0 and a > b)").select(F.greatest("a", "b").alias("late"), F.least("a", "b").alias("early")).distinct()
    pairs = staged(pairs, "line-pairs")
    many = members.where(F.col("together") > MAX_PAIRED).select("place")
    texts = staged(_with_line(placed, pairs.select(F.explode(F.array("late", "early")).alias("place")).union(many)), "line-texts")

    @pandas_udf("boolean")
    def one_edit(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([edits_within(x, y) for x, y in zip(a, b)], dtype=bool)

    paired = (
        pairs.join(texts.select(F.col("place").alias("late"), F.col("line").alias("x")), "late")
        .join(texts.select(F.col("place").alias("early"), F.col("line").alias("y")), "early")
        .where(one_edit("x", "y")).select(F.col("late").alias("place"))
    )
    place_type = distinct.schema["place"].dataType.simpleString()
    rests = texts.join(many.distinct(), "place", "left_semi").select("place", "line").mapInPandas(_remainders, f"n int, at int, rest long, whole boolean, place {place_type}")
    first = rests.groupBy("n", "at", "rest").agg(F.min(F.when(F.col("whole"), F.col("place"))).alias("short"), F.min(F.when(~F.col("whole"), F.col("place"))).alias("long"))
    # Equal spots (at >= 0) hold lines of one length; at -1 a line meets those one longer.
    hot = rests.join(first, ["n", "at", "rest"]).where("if(at >= 0 or whole, long, short) < place").select("place")
    return paired.union(hot).distinct()


def removed_lines(placed: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc, gone): the positions of the lines that each document loses."""
    lines = _segments(placed, min_chars)
    distinct = staged(
        lines.groupBy(*LINE).agg(F.min(F.expr(PLACE)).alias("place"), F.first("shorter").alias("shorter"), F.count("*").alias("times")),
        "lines",
    )
    near = _near_copies(placed, distinct).withColumn("near", F.lit(True))
    repeated = distinct.join(near, "place", "left").where("times > 1 or near").select(*LINE, "place", F.coalesce("near", F.lit(False)).alias("near"))
    return (
        lines.join(repeated, LINE).where(f"near or {PLACE} <> place")
        .groupBy("doc").agg(F.collect_set("pos").alias("gone"))
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """The documents without lines that repeat an earlier line, as (row, n_lines, n_removed).

    ``row`` holds all columns of the document with ``text`` (and ``n_chars``, where there
    is one) brought up to date. Lines shorter than ``min_chars`` and blank lines stay. Every
    document stays, even one left without text; a null text stays null. Repeated rows lose
    the same lines."""
    placed = places(docs)
    lines = F.split("text", "\n")
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone"), lambda at: F.get(lines, at))
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    row = F.col("row").withField("text", F.col("new"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("new").cast(docs.schema["n_chars"].dataType))
    removed = broadcast_if_small(staged(removed_lines(placed, min_chars), "removed-lines"), F.size("gone"))
    return (
        placed.join(removed, "doc", "left").withColumn("new", text)
        .select(row.alias("row"), F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"), F.greatest(F.size("gone"), F.lit(0)).alias("n_removed"))
    )
