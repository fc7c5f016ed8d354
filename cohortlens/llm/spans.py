"""Text spans of several kinds and their digests."""

from __future__ import annotations

import hashlib

Span = tuple[str, int, int]


def in_order(spans: list[Span], kinds: tuple[str, ...]) -> str:
    """``kind:start:end`` of every span, by start and then by the order of ``kinds``."""
    ordered = sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2]))
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in ordered)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def outside(spans: list[Span], taken: list[Span]) -> list[Span]:
    """The spans that overlap none of ``taken``."""
    return [s for s in spans if all(s[2] <= a or s[1] >= b for _, a, b in taken)]
