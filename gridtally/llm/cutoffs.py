"""Calibrate filter cutoffs on a labelled holdout, with a provable false rejection rate bound.

Each cutoff has the null hypothesis "this rejects too many good documents" and is certified only if
an exact binomial test rejects it (Angelopoulos et al., "Learn then Test", 2021). A Bonferroni
correction splits the error probability across rules and strata. Each rule's cutoffs are tested from
loosest to tightest until one fails; this fixed-sequence testing needs no further correction.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.llm.frames import Columns, apply_arrow_udf
from gridtally.operators.skew import join_lookup
from gridtally.sources.scratch import materialise_as_parquet

# Candidate cutoffs lie on a fixed logarithmic grid, so a histogram of the holdout is sufficient.
_GRID_STEPS = 512


@dataclass(frozen=True)
class RiskLimit:
    """Bound on the false rejection rate of every stratum.

    With probability ``confidence``, no stratum's rate exceeds ``false_rejection``. This assumes
    that the labelled good documents are a random sample of the good documents in their stratum.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0.5 <= self.confidence < 1):
            raise ValueError(
                "false_rejection must lie within 0 and 1, and confidence 0.5 and 1"
            )

    def allowance(self, n_good: int, n_rules: int, n_strata: int) -> tuple[int, int]:
        """Return how many rules the holdout can certify and the rejections allowed per rule."""
        for n_used in range(n_rules, 0, -1):
            alpha = (1 - self.confidence) / (n_used * n_strata)
            max_rejections = max_tolerated_rejections(
                n_good, self.false_rejection / n_used, alpha
            )
            if max_rejections >= 0:
                return n_used, max_rejections
        return 0, 0


def max_tolerated_rejections(n: int, rate: float, alpha: float) -> int:
    """Return the largest k with P(Binomial(n, rate) <= k) <= alpha, or -1 if there is none.

    ``alpha`` must be at most 0.5. For up to k rejections out of n, the Clopper-Pearson upper bound
    on the rejection rate does not exceed ``rate``.
    """
    k = np.arange(int(n * rate))
    log_ratios = np.log((n - k) / (k + 1) * rate / (1 - rate))
    log_pmf = np.cumsum(np.append(n * np.log1p(-rate), log_ratios))
    return int((np.logaddexp.accumulate(log_pmf) <= np.log(alpha)).sum()) - 1


def calibrate_cutoffs(
    holdout: DataFrame, signals: Mapping[str, Column], limit: RiskLimit
) -> DataFrame:
    """Return ``cutoffs`` per ``stratum``, mapping each rule to the lowest signal value that fails.

    ``holdout`` needs a non-null ``stratum``, a boolean ``good`` and the signals' input columns.
    Signals must be non-negative and ordered by priority: a stratum with few good documents uses
    only as many rules as its sample can certify, possibly none.

    Every certified rule is used, and any cutoff looser than a certified one is also certified. If a
    rule is the first to reject some bad documents, its cutoff is the midpoint of its tightest
    certified cutoff and their lowest signal. Otherwise it uses the tightest cutoff that rejects no
    good documents in the holdout.
    """
    scored = holdout.select(
        "stratum", "good", F.array(*signals.values()).alias("signals")
    )
    scored = materialise_as_parquet(scored, "holdout")
    rule_names = F.array(*map(F.lit, signals))
    certified = materialise_as_parquet(
        _compute_certified_cutoffs(scored.where("good"), len(signals), limit), "cutoffs"
    )

    bad_docs = join_lookup(scored.where("NOT good"), certified, "stratum")
    fails_rule = F.zip_with(
        "signals", "tightest", lambda signal, cutoff: signal >= cutoff
    )
    first_failures = bad_docs.withColumn(
        "rule", (F.array_position(fails_rule, True) - 1).cast("int")
    )
    midpoint = F.min(F.get("signals", "rule") + F.get("tightest", "rule")) / 2
    rule_midpoints = (
        first_failures.where("rule >= 0")
        .groupBy("stratum", "rule")
        .agg(midpoint.alias("halfway"))
    )
    rules = certified.select(
        "stratum", F.posexplode("sparing").alias("rule", "sparing")
    )
    candidates = rules.join(rule_midpoints, ["stratum", "rule"], "left")
    cutoff = F.coalesce("halfway", "sparing")
    entries = F.sort_array(F.collect_list(F.struct(F.get(rule_names, "rule"), cutoff)))
    cutoffs = candidates.groupBy("stratum").agg(
        F.map_from_entries(entries).alias("cutoffs")
    )
    return materialise_as_parquet(cutoffs, "cutoffs")


def _compute_certified_cutoffs(
    good_docs: DataFrame, n_rules: int, limit: RiskLimit
) -> DataFrame:
    """Return each stratum's ``tightest`` certified cutoffs, in rule order.

    ``sparing`` holds the tightest cutoffs that reject none of ``good_docs``, in the same order.
    """
    stratum_counts = good_docs.groupBy("stratum").count()
    n_strata = stratum_counts.count()

    def compute_allowances(counts: pa.Array) -> Columns:
        n_used, max_rejections = zip(
            *(limit.allowance(n, n_rules, n_strata) for n in counts.tolist())
        )
        return {"n_used": n_used, "tolerated": max_rejections}

    allowances = stratum_counts.select(
        "stratum",
        apply_arrow_udf(
            compute_allowances, "n_used int, tolerated bigint", F.col("count")
        ),
    )
    signals = good_docs.select(
        "stratum", F.posexplode("signals").alias("rule", "signal")
    )
    next_step = F.floor(F.log1p("signal") * _GRID_STEPS) + 1
    histogram = signals.groupBy("stratum", "rule", next_step.alias("step")).count()
    window = Window.partitionBy("stratum", "rule").orderBy(F.desc("step"))
    candidates = histogram.withColumn(
        "rejected", F.sum("count").over(window) - F.col("count")
    )
    certified = candidates.join(allowances, "stratum").where(
        "rule < n_used AND rejected <= tolerated"
    )
    cutoff = F.expm1(F.col("step") / _GRID_STEPS)
    per_rule = certified.groupBy("stratum", "rule").agg(
        F.min(cutoff).alias("tightest"), F.max(cutoff).alias("sparing")
    )
    sorted_rules = F.sort_array(F.collect_list(F.struct("rule", "tightest", "sparing")))
    per_stratum = per_rule.groupBy("stratum").agg(sorted_rules.alias("rules"))
    return per_stratum.select("stratum", "rules.tightest", "rules.sparing")
