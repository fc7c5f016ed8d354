"""Quality filter by weak supervision.

Several rules look at every document. Each votes that the text is good, votes that it is
bad, or abstains. Nobody labels documents: expectation-maximisation over the votes
estimates how often each rule votes either way on good and on bad documents, and the
posterior probability that a document is good replaces the usual demand that it pass
every single rule."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cohortlens.llm.common import staged

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
KEEP_FROM = 0.5
#: Distinct words are counted anew in every so many words, as their share falls with length.
WINDOW = 500
BLANK = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_plain", "n_short", "n_distinct", "n_lines")

GOOD, ABSTAIN, BAD = 0, 1, 2
#: Rule name, measure, and its limits: good up to the first, bad from the second.
RULES = (
    ("symbols", "n_symbols / n_words", 0.05, 0.2),
    ("repeated_phrases", "n_repeat_words / n_words", 0.3, 0.5),
    ("repeated_lines", "n_dup_lines / n_lines", 0.2, 0.4),
    ("capitals", "n_capitals / n_words", 0.2, 0.5),
    ("long_words", "word_chars / n_words", 9.0, 14.0),
    ("few_plain_words", "1 - n_plain / n_words", 0.3, 0.45),
    ("few_short_words", "1 - n_short / n_words", 0.85, 0.93),
    ("few_distinct_words", "1 - n_distinct / n_words", 0.7, 0.85),
)


def text_counts(text: str | None) -> tuple[int, ...]:
    """The COUNTS of one text; words end at ASCII white space only."""
    text = text or ""
    # Splitting bytes uses exactly the ASCII blanks.
    words = text.encode().split()
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen, covered = Counter(windows), 0
        for at, window in enumerate(windows):
            if seen[window] > 1:
                repeated += at + 3 - max(at, covered)
                covered = at + 3
    plain = [word for word in text.split() if word.isalpha()]
    lines = [line for line in text.split("\n") if line.strip(BLANK)]
    return (
        len(words),
        len(text) - sum(map(text.count, BLANK)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        sum(len(word) > 1 for word in text.split() if word.isupper()),
        len(plain),
        sum(len(word) <= 3 for word in plain),
        sum(len(set(words[at : at + WINDOW])) for at in range(0, len(words), WINDOW)),
        len(lines),
    )


def counts_of(text: Column) -> Column:
    """The COUNTS of a text column as a struct."""

    @pandas_udf(", ".join(f"{name} long" for name in COUNTS))
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_counts(t) for t in texts], columns=list(COUNTS), dtype="int64")

    return of(text)


def base_failed() -> Column:
    """Too short, or more than half of the words belong to a repeated phrase."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def vote_pattern() -> Column:
    """The votes of all rules as one number, a base-3 digit for each rule."""
    code = F.lit(0)
    for n, (_, measure, good, bad) in enumerate(RULES):
        vote = F.when(F.col("n_words") == 0, ABSTAIN).when(F.expr(measure) <= good, GOOD).when(F.expr(measure) >= bad, BAD).otherwise(ABSTAIN)
        code = code + vote * 3**n
    return code.cast("int")


def _votes(patterns: np.ndarray) -> np.ndarray:
    return patterns[:, None] // 3 ** np.arange(len(RULES)) % 3


def fit_posteriors(pattern_counts: dict[int, int], rounds: int = 200) -> list[float]:
    """Probability of a good document for every possible vote pattern.

    Expectation-maximisation of a mixture of good and bad documents in which rules vote
    independently. It starts from documents that some rule calls bad. Pseudo-counts stand
    for a weak belief that rules are right, so an empty or one-sided corpus still gives
    sensible odds."""
    patterns = np.array(sorted(pattern_counts), dtype=np.int64)
    weight = np.array([pattern_counts[int(p)] for p in patterns], dtype=float)
    votes = _votes(patterns)
    prior_votes = np.array([[8.0, 1.0, 0.1], [2.0, 1.0, 2.0]])
    good = np.where((votes == BAD).any(axis=1), 0.05, 0.95)
    every = _votes(np.arange(3 ** len(RULES)))
    for _ in range(rounds):
        share, logs = [], []
        for k, belongs in enumerate((good, 1 - good)):
            mass = weight * belongs
            table = np.stack([prior_votes[k, v] + (mass[:, None] * (votes == v)).sum(axis=0) for v in range(3)])
            logs.append(np.log(table / table.sum(axis=0)))
            share.append(mass.sum() + 1)
        odds = [np.log(share[k]) + sum(logs[k][v] @ (every == v).T for v in range(3)) for k in (0, 1)]
        posterior = 1 / (1 + np.exp(np.clip(odds[1] - odds[0], -500, 500)))
        moved = np.abs(posterior[patterns] - good).max(initial=0)
        good = posterior[patterns]
        if moved < 1e-9:
            break
    return posterior.tolist()


def posterior_column(voted: DataFrame) -> Column:
    """Fit on the ``votes`` column of all rows and return the posterior as an expression.
    The driver receives one count for each vote pattern, 3 ** len(RULES) at most."""
    found = {r["votes"]: r["count"] for r in voted.groupBy("votes").count().collect()}
    return F.element_at(F.lit(fit_posteriors(found)), F.col("votes") + 1)


def quality_report(docs: DataFrame) -> DataFrame:
    """Counts, votes, posterior and verdict of every document.

    A null or empty text has no words and fails the base rules. Repeated rows are judged
    alike and stay repeated; only ``doc_id`` and ``text`` are read."""
    counted = docs.select("doc_id", counts_of(F.col("text")).alias("c")).select("doc_id", "c.*")
    voted = staged(counted.withColumn("votes", vote_pattern()), "quality")
    return (
        voted.withColumn("p_good", posterior_column(voted)).withColumn("base_failed", base_failed())
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            (~F.col("base_failed") & (F.col("p_good") >= KEEP_FROM)).alias("kept"), "p_good",
            *[(F.floor(F.col("votes") / 3**n) % 3 == BAD).alias(f"against_{name}") for n, (name, *_) in enumerate(RULES)],
        )
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that the quality filter keeps, with all their columns. Texts are counted
    once: they are written with their votes, and judged when the votes of all are known."""
    counted = docs.select(F.struct("*").alias("row"), counts_of(F.col("text")).alias("c")).select("row", "c.*")
    voted = staged(counted.withColumn("votes", vote_pattern()), "quality")
    return voted.where(~base_failed() & (posterior_column(voted) >= KEEP_FROM)).select("row.*")
