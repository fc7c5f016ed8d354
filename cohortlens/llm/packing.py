"""Packing of tokenised documents into training sequences of fixed length.

Documents longer than a sequence are cut into whole sequences, with what is left over as
the first piece; everything else stays in one piece. Pieces are then placed by online
best-fit in bounded space: each goes into the open sequence it fills best, found through a
bitset with one bit for each amount of free space, and when too many sequences are open
the fullest closes first."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.bpe import MAX_KNOWN, OUTPUT_BYTES, read_ranks, shared_encoder

MAX_TOKENS = 1024
END_OF_TEXT = 2
MAX_OPEN = 100_000


class BestFit:
    """Places pieces of at most ``size`` tokens, keeping at most ``max_open`` sequences open."""

    def __init__(self, size: int = MAX_TOKENS, max_open: int = MAX_OPEN):
        self.size, self.max_open = size, max_open
        self.by_space: dict[int, list[int]] = defaultdict(list)
        self.spaces = 0  # bit s is set while a sequence with s free tokens is open
        self.open = self.opened = 0

    def _take(self, space: int) -> int:
        sequence = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces &= ~(1 << space)
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """(sequence, offset) of the next piece."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.size, self.opened
            self.opened += 1
        left = space - length
        if left:
            if self.open == self.max_open:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            self.by_space[left].append(sequence)
            self.spaces |= 1 << left
            self.open += 1
        return sequence, self.size - space


def pieces(
    docs: DataFrame, vocabulary: str, size: int = MAX_TOKENS, end: int = END_OF_TEXT, max_known: int = MAX_KNOWN, keep_words: bool = True
) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, ids) of every document's pieces, in which
    ``ids`` are little-endian 32-bit token ids. A null text is an empty one: only its end.
    With ``keep_words``, an executor keeps the words it has encoded for its next task."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]

    def run(batches):
        encoder, last = shared_encoder(ranks, max_known), np.array([end], dtype="<u4").tobytes()
        for batch in batches:
            rows, held = [], 0
            for doc_id, ids in zip(batch["doc_id"], encoder.encode([t or "" for t in batch["text"]])):
                ids += last
                total = len(ids) // 4
                cuts = [0, *range(total % size or size, total + 1, size)] if total > size else [0, total]
                for n, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    part = ids[4 * a : 4 * b]
                    rows.append((doc_id, n, a, b - a, zlib.crc32(part), part))
                held += len(ids)
                if held >= OUTPUT_BYTES:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, held = [], 0
            yield pd.DataFrame(rows, columns=columns)
        if not keep_words:
            shared_encoder.cache_clear()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, ids binary"
    )


def pack(cut: DataFrame, size: int = MAX_TOKENS, max_open: int = MAX_OPEN) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of at most ``size``.

    Every task packs the pieces dealt to it, the longest first, and reads them as a
    stream; it holds no more than ``max_open`` open sequences. Sequence ids are unique
    across tasks and have gaps."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cut.schema)

    def run(batches):
        from pyspark import TaskContext

        first = TaskContext.get().partitionId() << 40
        bins = BestFit(size, max_open)
        for batch in batches:
            placed = [bins.place(int(length)) for length in batch["length"]]
            yield batch.assign(sequence_id=[first + s for s, _ in placed], offset=[o for _, o in placed])

    dealt = cut.repartition(F.xxhash64("doc_id", "piece", "ids_crc32"))
    return dealt.sortWithinPartitions(F.desc("length"), "doc_id", "piece").mapInPandas(run, f"{schema}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, vocabulary: str, max_known: int = MAX_KNOWN, keep_words: bool = True) -> DataFrame:
    """Every piece of every document with its token ids and its place in the training
    sequences. A smaller ``max_known`` trades time for the memory of the encoder's word list;
    without ``keep_words``, that memory is free again after each task."""
    return pack(pieces(docs, vocabulary, max_known=max_known, keep_words=keep_words))
