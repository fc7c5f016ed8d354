"""Cohort segmentation: quartiles, percent rank, executive categories and approximate
quantiles of the priority score.

Whole-cohort ranks never use a window without a partition key (that would put
every student into one task); they come from operators.positions, which works on
range partitions and per-partition offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.rules import HIGH, LOW, MEDIUM, dec
from cohortlens.operators.positions import ntile_from_position, with_global_position


def risk_quartiles(profile: DataFrame, buckets: int = 4) -> DataFrame:
    """NTILE(4) over score descending, then student_id: quartile 1 holds the highest scores."""
    scored = profile.filter(F.col("score").isNotNull()).select("student_id", "score")
    ranked = with_global_position(
        scored, [F.col("score").desc(), F.col("student_id").asc()], name="_pos", total_name="_n"
    )
    return ranked.select("student_id", "score", ntile_from_position(F.col("_pos"), F.col("_n"), buckets).alias("quartile"))


def risk_percent_rank(profile: DataFrame) -> DataFrame:
    """(rank - 1) / (n - 1) with rank = 1 + students with a strictly smaller score."""
    scored = profile.filter(F.col("score").isNotNull()).select("student_id", "score")
    # Pre-aggregate to one row per distinct score, so a very common score is a single row.
    per_score = scored.groupBy("score").agg(F.count(F.lit(1)).alias("_c"))
    cum = with_global_position(per_score, [F.col("score").asc()], name="_cum", weight=F.col("_c"), total_name="_n")
    ranks = cum.select(
        "score",
        F.when(F.col("_n") <= 1, F.lit(0.0))
        .otherwise((F.col("_cum") - F.col("_c")).cast("double") / (F.col("_n") - 1).cast("double"))
        .alias("pct_rank"),
    )
    return scored.join(ranks, "score").select("student_id", "score", "pct_rank")


def executive_category(profile: DataFrame, addiction_cut=25, stress_cut=7, wellbeing_cut=45) -> DataFrame:
    conds = [
        F.coalesce(F.col("addiction") >= dec(addiction_cut), F.lit(False)),
        F.coalesce(F.col("stress") >= dec(stress_cut), F.lit(False)),
        F.coalesce(F.col("wellbeing") < dec(wellbeing_cut), F.lit(False)),
    ]
    n = F.lit(0)
    for c in conds:
        n = n + F.when(c, 1).otherwise(0)
    base = profile.select("student_id", "addiction", "stress", "wellbeing", n.cast("int").alias("conditions"))
    base = base.withColumn(
        "category", F.when(F.col("conditions") >= 2, HIGH).when(F.col("conditions") == 1, MEDIUM).otherwise(LOW)
    )
    quart = risk_quartiles(profile).select("student_id", "quartile")
    pct = risk_percent_rank(profile).select("student_id", "pct_rank")
    return (
        base.join(quart, "student_id", "left")
        .join(pct, "student_id", "left")
        .select("student_id", "addiction", "stress", "wellbeing", "conditions", "category", "quartile", "pct_rank")
    )


def approx_score_quantiles(profile: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per country: exact count of scores and approximate 25/50/75/90th percentiles.

    percentile_approx keeps a mergeable sketch per country (partial aggregation),
    so a country with a large share of students is summarised map-side.
    """
    probs = [0.25, 0.50, 0.75, 0.90]
    scored = profile.filter(F.col("score").isNotNull())
    agg = scored.groupBy("country").agg(
        F.count(F.lit(1)).cast("long").alias("n_scores"),
        F.percentile_approx(F.col("score").cast("double"), probs, accuracy).alias("_q"),
    )
    return agg.select(
        "country", "n_scores", *[F.col("_q").getItem(i).alias(f"p{int(p * 100)}") for i, p in enumerate(probs)]
    )


# ---- reference SQL (DuckDB) ----

def _profile_all() -> str:
    from cohortlens.plans.profile import risk_profile_sql_cte

    return risk_profile_sql_cte("Todos")


RISK_QUARTILES_SQL = f"""WITH {_profile_all()}
SELECT student_id, score, CAST(ntile(4) OVER (ORDER BY score DESC, student_id ASC) AS INTEGER) AS quartile
FROM profile WHERE score IS NOT NULL"""

RISK_PERCENT_RANK_SQL = f"""WITH {_profile_all()}
SELECT student_id, score, percent_rank() OVER (ORDER BY score) AS pct_rank
FROM profile WHERE score IS NOT NULL"""
