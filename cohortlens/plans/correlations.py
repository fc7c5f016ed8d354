"""How strongly the survey metrics move together.

Every task sums up its answers for all pairs of metrics at once, with matrices of metrics by
metrics, and hands on one row for each pair. These partial sums stand about the means of their
own answers, so that combining them loses no digits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.plans.panel import coded_as_numbers
from cohortlens.sources.schemas import METRIC_NAMES

SUMS = "a int, b int, n bigint, mean_a double, mean_b double, aa double, bb double, ab double, min_a double, max_a double, min_b double, max_b double"


def _sums(x: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each pair (a, b) of columns, over the rows that hold both: their number, the mean of a,
    the squared deviations of a, the products of deviations, and the range of a."""
    held = ~np.isnan(x)
    has = held.astype(float)
    columns = np.maximum(has.sum(axis=0), 1)
    centre = np.where(held, x, 0).sum(axis=0) / columns
    z = np.where(held, x - centre, 0)
    n, s = has.T @ has, z.T @ has
    mean = s / np.maximum(n, 1)
    low, high = np.where(held, x, np.inf), np.where(held, x, -np.inf)
    lows, highs = (np.repeat(v[:, None], x.shape[1], axis=1) for v in (low.min(axis=0), high.max(axis=0)))
    for b in np.flatnonzero(~held.all(axis=0)):
        rows = held[:, b]
        lows[:, b], highs[:, b] = low[rows].min(axis=0, initial=np.inf), high[rows].max(axis=0, initial=-np.inf)
    return n, centre[:, None] + mean, (z * z).T @ has - s * mean, z.T @ z - s * mean.T, lows, highs


def _combined(one: tuple[np.ndarray, ...], other: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    (n, mean, aa, ab, low, high), (n2, mean2, aa2, ab2, low2, high2) = one, other
    total = np.maximum(n + n2, 1)
    apart = np.where((n > 0) & (n2 > 0), mean2 - mean, 0)
    weight = n * n2 / total
    return (
        n + n2, (n * mean + n2 * mean2) / total, aa + aa2 + apart * apart * weight,
        ab + ab2 + apart * apart.T * weight, np.minimum(low, low2), np.maximum(high, high2),
    )


def pair_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each pair of columns, over all rows of a task."""
    sums = None
    for batch in batches:
        if len(batch):
            found = _sums(batch.to_numpy(dtype=float))
            sums = found if sums is None else _combined(sums, found)
    if sums is not None:
        n, mean, aa, ab, low, high = sums
        a, b = np.triu_indices(len(n), 1)
        yield pd.DataFrame({
            "a": a, "b": b, "n": n[a, b].astype("int64"), "mean_a": mean[a, b], "mean_b": mean[b, a],
            "aa": aa[a, b], "bb": aa[b, a], "ab": ab[a, b],
            "min_a": low[a, b], "max_a": high[a, b], "min_b": low[b, a], "max_b": high[b, a],
        })


def _about_mean(within: str, one: str, other: str) -> Column:
    """Products of the deviations from the means of all answers, out of the tasks' sums."""
    return F.aggregate("parts", F.lit(0.0), lambda s, p: s + p[within] + p["n"] * (p[f"mean_{one}"] - F.col(one)) * (p[f"mean_{other}"] - F.col(other)))


def metric_correlations(accepted: DataFrame) -> DataFrame:
    """Pearson correlation of every pair of metrics over the answers that hold both.

    The correlation is null for fewer than two answers and where a metric never varies."""
    numbers = coded_as_numbers(accepted.select(*METRIC_NAMES)).select(*[F.col(m).cast("double").alias(m) for m in METRIC_NAMES])
    # One answer without metrics keeps all pairs in the result of an empty sheet.
    blank = accepted.sparkSession.range(1).select(*[F.lit(None).cast("double").alias(m) for m in METRIC_NAMES])
    parts = numbers.unionByName(blank).mapInPandas(pair_sums, SUMS)
    # As many parts for a pair as there were tasks.
    pairs = parts.groupBy(F.col("a").alias("first"), F.col("b").alias("second")).agg(
        F.sum("n").alias("answers"),
        *[(F.sum(F.col("n") * F.col(f"mean_{m}")) / F.nullif(F.sum("n"), F.lit(0))).alias(m) for m in "ab"],
        ((F.min("min_a") < F.max("max_a")) & (F.min("min_b") < F.max("max_b"))).alias("varies"),
        F.collect_list(F.when(F.col("n") > 0, F.struct("n", "mean_a", "mean_b", "aa", "bb", "ab"))).alias("parts"),
    )
    spread = F.sqrt(_about_mean("aa", "a", "a")) * F.sqrt(_about_mean("bb", "b", "b"))
    value = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), _about_mean("ab", "a", "b") / spread))
    name = lambda n: F.element_at(F.lit(METRIC_NAMES), F.col(n) + 1)
    return pairs.select(name("first").alias("metric_a"), name("second").alias("metric_b"), "answers", F.when(F.col("varies"), value).alias("correlation"))
