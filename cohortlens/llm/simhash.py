"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits; each is the majority of that bit over the hashes of
the document's word shingles. Two fingerprints are linked when they differ in at most two
bits, and documents connected by links form one group.

Links are found with an inverted index over the eight bytes of a fingerprint and their
positions. Two changed bits touch at most two bytes, so linked fingerprints share at least
six bytes at the same positions. The index is therefore keyed by every choice of six
positional bytes: exactly the pairs that reach the required count meet in a posting list,
and a list can hold no more than 65,536 fingerprints, the values of the two free bytes.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cohortlens.llm.common import staged
from cohortlens.llm.components import connected_components

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_BITS = 2
BLOCK = 1 << 16


def text_fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one UTF-8 text as an unsigned integer; 0 for a text without words.

    A-Z are lower-cased, words end at ASCII white space, and a text with fewer words than
    a shingle counts as a single one."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    last = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:last].tolist(), (ends[min(shingle_words, len(words)) - 1 :] - 1).tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), BLOCK):
        block = hashes[at : at + BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a text column as a (signed) long."""

    @pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        values = np.array([text_fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
        return pd.Series(values.view(np.int64))

    return of(text.cast("binary"))


def hex_digits(fp: Column) -> Column:
    return F.lower(F.lpad(F.hex(fp), 16, "0"))


def _spanning_links(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what is connected among the fingerprints of one posting list."""
    values = np.unique(values)
    bits = values.view(np.uint64)
    todo, links = np.ones(len(values), dtype=bool), []
    for first in range(len(values)):
        if not todo[first]:
            continue
        todo[first], queue = False, [first]
        while queue:
            at = queue.pop()
            rest = np.flatnonzero(todo)
            near = rest[np.bitwise_count(bits[rest] ^ bits[at]) <= max_bits]
            todo[near] = False
            links += [(int(values[at]), int(values[n])) for n in near]
            queue += near.tolist()
    return links


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between the distinct values of the long column ``fp``: together they
    connect exactly those fingerprints that a chain of links connects."""
    keys = []
    for n, free in enumerate(combinations(range(8), max_bits)):
        mask = ((1 << 64) - 1) ^ sum(0xFF << (8 * byte) for byte in free)
        mask -= (mask >> 63) << 64
        keys.append(F.struct(F.lit(n).alias("bytes"), F.col("fp").bitwiseAND(F.lit(mask).cast("long")).alias("shared")))
    postings = (
        fingerprints.select("fp").distinct()
        .select("fp", F.explode(F.array(*keys)).alias("key"))
        .groupBy("key.bytes", "key.shared").agg(F.collect_list("fp").alias("fps"))
        .where(F.size("fps") > 1)
        .select("fps")
    )

    def verify(batches):
        for batch in batches:
            links = {link for fps in batch["fps"] for link in _spanning_links(np.asarray(fps, dtype=np.int64), max_bits)}
            yield pd.DataFrame(sorted(links), columns=["a", "b"], dtype="int64")

    return postings.mapInPandas(verify, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    ``component_id`` is the smallest doc_id in the document's group, itself included.
    Empty and null texts have fingerprint zero and are linked like any other. Repeated
    rows stay repeated; rows without doc_id link documents but never name a group."""
    fps = staged(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")), "fingerprints")
    least = fps.groupBy("fp").agg(F.min("doc_id").alias("least"))
    roots = connected_components(fingerprint_links(fps, max_bits))
    rooted = least.join(roots, least.fp == roots.node, "left").select("fp", F.coalesce("root", "fp").alias("root"), "least")
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(groups, "root").select("fp", "component_id")
    return fps.join(named, "fp").select("doc_id", hex_digits(F.col("fp")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group, with all its columns: the one with the smallest doc_id,
    and of repeated rows a single one. A group without any doc_id keeps one row too."""
    rows = staged(
        docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), fingerprint(F.col("text"), shingle_words).alias("fp")), "documents"
    )
    fps = staged(rows.groupBy("fp").agg(F.min("id").alias("least")), "fingerprints")
    roots = connected_components(fingerprint_links(fps, max_bits))
    others = (
        fps.join(roots, fps.fp == roots.node, "left").select("fp", "least", F.coalesce("root", "fp").alias("root"))
        .groupBy("root").agg(F.min(F.struct(F.col("least").isNull().alias("none"), "least", "fp")).alias("first"))
        .select(F.col("first.fp").alias("fp"))
    )
    # The first row of each fingerprint is picked map-side before the shuffle, so a text
    # copied into a third of the rows does not meet in one task.
    in_order = Window.partitionBy("fp").orderBy(F.col("id").asc_nulls_last())
    first = rows.withColumn("n", F.row_number().over(in_order)).where("n = 1")
    return first.join(others, "fp", "left_semi").select("row.*")
