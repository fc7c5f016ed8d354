"""Byte-level BPE encoding and decoding of whole corpora.

Merges are replayed over the distinct words of a block of documents at once rather than
text by text. An inverted index leads from a token pair to the places where it stands; the
merges are applied in rank order, and each touches only its own places and their
neighbours. Every text is then put together from its words' ids.

A block is what a task reads at a time, so no word list is gathered across tasks, and
words seen before are looked up instead of merged again."""

from __future__ import annotations

import base64
import json
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern of the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_KNOWN = 1_000_000
#: Ids that a task gathers before it hands documents on.
OUTPUT_BYTES = 4_000_000
NONE = 1 << 30


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to ids: from a rank file of base64 tokens, or from a tokenizer's JSON
    file, which writes each byte as a visible character and lists tokens in merge order."""
    if path.endswith(".json"):
        with open(path, encoding="utf-8") as file:
            saved = json.load(file)
        visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in visible]
        byte = {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}
        special = {added["content"] for added in saved["added_tokens"]}
        return {bytes(map(byte.get, token)): rank for token, rank in saved["model"]["vocab"].items() if token not in special}
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class MergeReplay:
    """Encodes many words at once by replaying the merges in rank order.

    A vocabulary that was trained by merging never makes an earlier merge possible later,
    so every rank is visited once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])
        pairs = [
            (ranks[token[:cut]] << 32 | ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        self.pairs, self.merged = np.array(sorted(pairs) + [(NONE << 32, NONE)]).T.copy()

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair becomes, NONE where it never merges."""
        keys = left << 32 | right
        at = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[at] == keys, self.merged[at], NONE)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Ids of every word as little-endian 32-bit integers; no word may be empty."""
        if not words:
            return []
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        ends = np.cumsum(lengths)
        token = self.bytes[np.frombuffer(b"".join(words), dtype=np.uint8)]
        size = len(token)
        after, before = np.arange(1, size + 1), np.arange(-1, size - 1)
        after[ends - 1], before[ends - lengths] = -1, -1
        becomes = np.full(size, NONE)  # what the pair that starts here merges to
        alive = np.ones(size, dtype=bool)
        index: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def note(places: np.ndarray) -> None:
            """Look up the pairs that start at these places and enter them in the index."""
            places = places[after[places] >= 0]
            if not len(places):
                return
            becomes[places] = ranks = self._merged(token[places], token[after[places]])
            order = np.argsort(ranks, kind="stable")
            ranks, places = ranks[order], places[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            for at, to in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ranks)]):
                rank = int(ranks[at])
                if rank == NONE:
                    break
                if rank not in index:
                    index[rank] = []
                    heappush(queue, rank)
                index[rank].append(places[at:to])

        note(np.arange(size))
        while queue:
            rank = heappop(queue)
            places = np.concatenate(index.pop(rank))
            while len(places := places[becomes[places] == rank]):
                # Where such pairs overlap, the leftmost goes first.
                ahead = before[places]
                now = places[(ahead < 0) | (becomes[ahead] != rank)]
                gone = after[now]
                follows = after[gone]
                token[now], after[now], alive[gone] = rank, follows, False
                becomes[gone] = NONE
                before[follows[follows >= 0]] = now[follows >= 0]
                leads = before[now]
                leads = leads[leads >= 0]
                becomes[now] = -1
                leads = leads[becomes[leads] != -1]
                becomes[now] = becomes[leads] = NONE
                note(np.concatenate((now, leads)))
        ids = token[alive].astype("<u4").tobytes()
        to = np.cumsum(alive)[ends - 1] * 4
        return [ids[a:b] for a, b in zip([0, *to[:-1].tolist()], to.tolist())]


class TextEncoder:
    """Encodes texts, keeping what it learnt about their words.

    Texts are cut before single spaces and around single line ends, where the split pattern
    always starts a new word. A text with longer white space is split by the pattern as a
    whole. Memory is bounded by ``max_known``: the words kept start anew beyond it, and texts
    are taken in blocks of eight times as many characters."""

    def __init__(self, ranks: dict[bytes, int], max_known: int = MAX_KNOWN):
        self.max_known = max_known
        self.ranks, self.replay, self.split = ranks, MergeReplay(ranks), regex.compile(SPLIT_PATTERN)
        self.words: dict[str, bytes] = {}
        self.known: dict[str, bytes] = {}

    def _split(self, piece: str) -> list[str]:
        word = piece.rstrip(".,;:!?")
        if word[word[:1] == " " :].isalpha():  # most pieces: letters, then perhaps a stop
            return [word, piece[len(word) :]] if len(word) < len(piece) else [word]
        return self.split.findall(piece)

    def _encode_new(self, pieces: list[str]) -> list[bytes]:
        cut = list(map(self._split, pieces))
        if len(self.words) > self.max_known:
            self.words.clear()
        new = list(set(chain.from_iterable(cut)).difference(self.words))
        utf8 = [w.encode() for w in new]
        whole = [self.ranks.get(w) for w in utf8]
        merged = iter(self.replay.encode([w for w, rank in zip(utf8, whole) if rank is None]))
        self.words.update(zip(new, [next(merged) if rank is None else rank.to_bytes(4, "little") for rank in whole]))
        return [b"".join(map(self.words.__getitem__, words)) for words in cut]

    def encode(self, texts: list[str]):
        """Yield the ids of every text as little-endian 32-bit integers, in order."""
        block, chars = [], 0
        for text in texts:
            block.append(text)
            chars += len(text)
            if chars >= 8 * self.max_known:
                yield from self._encode_block(block)
                block, chars = [], 0
        yield from self._encode_block(block)

    @staticmethod
    def _cut(text: str) -> list[str]:
        if "\0" in text or not text:
            return [text]
        pieces = text.replace(" ", "\0 ").replace("\n", "\0\n\0").replace("\n\0\0 ", "\n\0 ").split("\0")
        return pieces[not pieces[0] : len(pieces) - (not pieces[-1])]

    def _encode_block(self, texts: list[str]):
        cut = list(map(self._cut, texts))
        if len(self.known) > self.max_known:
            self.known.clear()
        new = set(chain.from_iterable(cut)).difference(self.known)
        new = [p for p in new if p and not p[-1].isspace() and not p[p[0] == " "].isspace()]
        self.known.update(zip(new, self._encode_new(new)))
        self.known["\n"] = self._encode_new(["\n"])[0]
        for text, pieces in zip(texts, cut):
            parts = list(map(self.known.get, pieces))
            yield self._encode_new([text])[0] if None in parts else b"".join(parts)


@lru_cache(maxsize=1)
def shared_encoder(ranks: Broadcast, max_known: int = MAX_KNOWN) -> TextEncoder:
    """The encoder of this worker process: later tasks go on with the words it knows."""
    return TextEncoder(ranks.value, max_known)


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """(doc_id, ids, decoded): the token ids of every whole text, as binary little-endian
    32-bit integers, and the bytes that these ids decode to.

    A null text counts as empty. Special tokens are not known: their strings are ordinary
    text. The vocabulary is read once and sent to the tasks; its size is that of the file."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def run(batches):
        encoder = shared_encoder(ranks)
        tokens = {rank: token for token, rank in ranks.value.items()}
        for batch in batches:
            rows, size = [], 0
            for doc_id, ids in zip(batch["doc_id"], encoder.encode([t or "" for t in batch["text"]])):
                decoded = b"".join(map(tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))
                rows.append((doc_id, ids, decoded))
                size += len(ids)
                if size >= OUTPUT_BYTES:
                    yield pd.DataFrame(rows, columns=["doc_id", "ids", "decoded"])
                    rows, size = [], 0
            yield pd.DataFrame(rows, columns=["doc_id", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, ids binary, decoded binary")


def encoding_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Token count and SHA-256 of the ids and of the decoded bytes, for every document."""
    return encode_documents(docs, rank_file).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
