"""Allow and block rules for URLs, looked up in a trie.

The trie runs over a rule's host labels from the right, then over its path segments, so one
walk along a URL passes every rule that fits it; the last one passed is the longest and
decides. The rules are few and sent to every task; pages need no shuffle."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: Verdict, host and start of the path.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
ADDRESS = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
ASCII_LOWER = {upper: upper + 32 for upper in range(65, 91)}
PATH, RULE = object(), object()


def build_trie(rules=RULES) -> dict:
    """Nodes are dictionaries: host labels, then PATH, then whole path segments. Under RULE
    a node keeps its rules by the beginning that the next segment must have."""
    root: dict = {}
    for verdict, host, path in rules:
        node = root
        for label in reversed(host.split(".")):
            node = node.setdefault(label, {})
        node = node.setdefault(PATH, {})
        *whole, rest = path.split("/")
        for segment in whole:
            node = node.setdefault(segment, {})
        node.setdefault(RULE, {})[rest] = (host + path, verdict)
    return root


def split_url(url: str | None) -> tuple[str, str]:
    """Host with A-Z lower-cased, and path; both empty without ``://``."""
    found = ADDRESS.search(url or "")
    return (found[1].translate(ASCII_LOWER), found[2]) if found else ("", "")


def longest_rule(trie: dict, host: str, path: str) -> tuple[str | None, str | None]:
    """Text and verdict of the longest rule that fits, a longer host before a longer path."""
    best = (None, None)
    node, segments = trie, path.split("/")
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        inner = node.get(PATH)
        for segment in segments:
            if inner is None:
                break
            fits = [rest for rest in inner.get(RULE, ()) if segment.startswith(rest)]
            if fits:
                best = inner[RULE][max(fits, key=len)]
            inner = inner.get(segment)
    return best


def judge_urls(pages: DataFrame, rules=RULES, default: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) for every page. URLs that no rule fits, and null
    or malformed ones, get the ``default`` verdict and a null rule."""
    trie_rules = pages.sparkSession.sparkContext.broadcast(tuple(rules))

    @pandas_udf("host string, path string, rule string, verdict string")
    def judged(urls: pd.Series) -> pd.DataFrame:
        trie, rows = build_trie(trie_rules.value), []
        for url in urls:
            host, path = split_url(url)
            rule, verdict = longest_rule(trie, host, path)
            rows.append((host, path, rule, verdict or default))
        return pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"], dtype=object)

    return pages.select("page_id", judged(F.col("url")).alias("judged")).select("page_id", "judged.*")
