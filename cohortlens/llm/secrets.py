"""Secrets in texts: keyed assignments, access keys, hexadecimal strings, and random
strings that a tokenizer gives away.

A subword vocabulary writes words and names in long tokens but has none for random
characters, so a string with few characters per token is most likely a credential. Known
digests (hexadecimal, of a usual length), UUIDs and plain numbers are no secrets for this
test. Neither are names, which split into words that the vocabulary writes in long tokens."""

from __future__ import annotations

import re
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame

from cohortlens.llm.bpe import SPLIT_PATTERN, read_ranks
from cohortlens.llm.spans import Span, digest, in_order, outside

KINDS = ("assign", "access", "hex", "random")
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{8,}")
LONG = 20
DENSE = re.compile(r"[A-Za-z0-9]{6}")
PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
KNOWN = re.compile(
    r"[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
    r"|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9_=/+-]+"
)
MAX_CHARS_PER_TOKEN = 2.0
#: For one short word in one case, which may be of a language that the vocabulary hardly knows.
MAX_FOR_A_WORD = 1.5


def base_spans(text: str) -> list[Span]:
    """Assignments of at least 6 characters, access keys of 20, hexadecimal runs of 24."""
    found: list[Span] = []
    lower = text.lower()
    if any(name in lower for name in ASSIGN_NAMES):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


class RandomStrings:
    """Tells random strings from names by the tokens that a vocabulary needs for them."""

    def __init__(self, encoding: tiktoken.Encoding, most: float = MAX_CHARS_PER_TOKEN):
        self.encoding, self.most = encoding, most
        self.is_random = lru_cache(200_000)(self._is_random)

    def _tokens(self, word: str) -> int:
        # Words of a text mostly have their tokens together with the blank before them.
        return min(len(self.encoding.encode_ordinary(word)), len(self.encoding.encode_ordinary(f" {word}")))

    def _is_random(self, string: str) -> bool:
        if KNOWN.fullmatch(string):
            return False
        if len(string) >= LONG and any(c.isdigit() for c in string):
            return len(string) <= self.most * len(self.encoding.encode_ordinary(string))
        parts = PART.findall(string)
        letters = sum(map(len, parts))
        if 3 * letters < len(string) or not DENSE.search(string):  # sizes, dates, lists of letters
            return False
        most = MAX_FOR_A_WORD if len(string) < LONG and parts == [string] else self.most
        return letters <= most * sum(map(self._tokens, parts))

    def spans(self, text: str) -> list[Span]:
        found = []
        for m in CANDIDATE.finditer(text):
            # A short piece of a word with other letters around it is no string of its own.
            whole = len(m[0]) >= LONG or not (text[m.start() - 1 : m.start()].isalpha() or text[m.end() : m.end() + 1].isalpha())
            if whole and self.is_random(m[0]):
                found.append(("random", *m.span()))
        return found


def random_spans(text: str, encoding: tiktoken.Encoding, most: float = MAX_CHARS_PER_TOKEN) -> list[Span]:
    """Strings of 8 characters or more that need a token for every ``most`` characters."""
    return RandomStrings(encoding, most).spans(text)


def find_secrets(docs: DataFrame, rank_file: str) -> DataFrame:
    """One row per document: counts of the three fixed kinds, a digest of their spans, and
    all spans with the random strings outside them. A null text counts as empty."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    columns = ["doc_id", "n_assign", "n_access", "n_hex", "n_random", "base_sha256", "spans"]

    def run(batches):
        encoding = tiktoken.Encoding("secrets", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.value, special_tokens={})
        strings = RandomStrings(encoding)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                base = base_spans(text or "")
                added = outside(strings.spans(text or ""), base)
                counts = [sum(s[0] == kind for s in base + added) for kind in KINDS]
                rows.append((doc_id, *counts, digest(in_order(base, KINDS)), in_order(base + added, KINDS)))
            yield pd.DataFrame(rows, columns=columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        run, f"doc_id {kind}, n_assign long, n_access long, n_hex long, n_random long, base_sha256 string, spans string"
    )
