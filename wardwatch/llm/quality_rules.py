"""Quality filters with a statistical guarantee on the false rejection rate.

Labelled documents are split into a proposal set, used to choose a cutoff for each signal, and a
holdout set. Those cutoffs and progressively looser multiples of them are tested on the holdout, per
stratum, with exact binomial bounds ("Learn then Test", Angelopoulos et al., 2021). Within a stratum
the multiples are nested, which allows fixed-sequence testing. Across strata the significance level
is Bonferroni-corrected.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    ceil,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    posexplode,
    size,
    struct,
    when,
)

from wardwatch.llm.corpus import doc_id, row_key, valid_utf8_text, resolve_labels
from wardwatch.llm.steps import Batches, map_batches, stored
from wardwatch.llm.text_statistics import COUNT_DESCRIPTIONS, with_text_counts
from wardwatch.operators.joins import look_up, total_bytes
from wardwatch.runtime import materialize_with_metrics

BASE_FAILURE_CONDITION = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

# Ratios in [0, 1], given as (numerator, denominator). Higher values mean lower quality.
SIGNALS = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "short_words": ("n_words", "word_chars"),
    "long_words": ("least(word_chars, 100 * n_words)", "100 * n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "stutters": ("n_stutters", "n_words"),
}
# Multipliers of the proposed cutoffs to test on the holdout set.
SLACK_FACTORS = (1.0, 1.1, 1.25, 1.5, 2.0, 3.0, 5.0, 10.0)

_STEPS = 1000
_PROPOSAL_FRACTION = 0.25


@dataclass(frozen=True)
class RiskLimit:
    """Limit on the rate at which good documents are rejected.

    With probability `confidence`, no stratum's false rejection rate exceeds `false_rejection`.
    Within that limit, rejecting one good document costs as much as keeping `caution` bad ones.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95
    caution: float = 10.0


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    limit: RiskLimit = RiskLimit(),
) -> DataFrame:
    """Calibrate the quality rules on `labels` and evaluate them on each input row.

    Returns `doc_id`, the `COUNT_DESCRIPTIONS` columns, `base_failed`, `kept`, `failed_rules` (the
    signals that exceed their cutoffs) and `risk_bound` (the certified bound for the row's stratum,
    among texts that pass the base rules).

    `labels` has `doc_id` and `quality`, where 1 means good. Null labels are ignored, and duplicate
    texts count once. Null is treated as a separate stratum. If a stratum has too few labels to
    certify any cutoffs, only the base rules apply and the bound is null. Null or empty texts fail
    the base rules.
    """
    stratum_key = coalesce(concat(lit("="), col(stratum_col).cast("string")), lit(""))
    texts = docs.select(
        *row_key(), doc_id(), stratum_key.alias("stratum"), valid_utf8_text()
    )
    text_counts = stored(with_text_counts(texts), "text-counts")
    text_counts = text_counts.withColumn("base_failed", expr(BASE_FAILURE_CONDITION))
    resolved_labels = resolve_labels(labels, col("quality") == 1)
    labelled = text_counts.filter("NOT base_failed").join(resolved_labels, "order_id")
    labelled = labelled.groupBy("stratum", "text_hash", *COUNT_DESCRIPTIONS).agg(
        F.max("good").alias("good")
    )
    labelled = stored(labelled, "labelled-counts")

    in_proposal_set = pmod("text_hash", lit(1000)) < 1000 * _PROPOSAL_FRACTION
    cutoffs = propose_cutoffs(labelled.filter(in_proposal_set))
    slacks = certify_slacks(labelled.filter(~in_proposal_set), cutoffs, limit)
    slacks, size_bytes = materialize_with_metrics(slacks, total_bytes())
    failed_rules = _failed_rules(cutoffs)
    return look_up(text_counts, slacks, size_bytes, ["stratum"], ["order_id"]).select(
        "doc_id",
        *COUNT_DESCRIPTIONS,
        "base_failed",
        (~col("base_failed") & (size(failed_rules) == 0)).alias("kept"),
        array_join(failed_rules, ",").alias("failed_rules"),
        "risk_bound",
    )


def propose_cutoffs(labelled: DataFrame) -> dict[str, float]:
    """Greedily add cutoffs that separate bad documents from good until none has a positive gain.

    Ties are broken by picking the signal with the most tied cutoffs and taking the middle one.
    """
    signal_bins = array(*(ceil(_signal_ratio(name) * _STEPS) for name in SIGNALS))
    cutoffs = {}
    for _ in SIGNALS:
        bin_counts = (
            labelled.select(posexplode(signal_bins), "good")
            .groupBy("pos", "col", "good")
            .count()
        )
        gains = np.zeros((len(SIGNALS), _STEPS + 1))
        for signal_index, bin_index, is_good, count in bin_counts.collect():
            gains[signal_index, :bin_index] += -count if is_good else count
        if gains.max() <= 0:
            break
        best_bins = {
            name: np.flatnonzero(row == gains.max())
            for name, row in zip(SIGNALS, gains)
        }
        name = max(best_bins, key=lambda signal: len(best_bins[signal]))
        cutoffs[name] = int(best_bins[name][len(best_bins[name]) // 2]) / _STEPS
        labelled = labelled.filter(_signal_ratio(name) <= cutoffs[name])
    return cutoffs


def certify_slacks(
    holdout: DataFrame, cutoffs: dict[str, float], limit: RiskLimit
) -> DataFrame:
    """Return the lowest-cost certified `slack` and its `risk_bound` per `stratum` that has one."""
    level = (1 - limit.confidence) / max(
        holdout.select("stratum").distinct().count(), 1
    )
    is_rejected = size(_failed_rules(cutoffs)) > 0
    candidates = holdout.withColumn("slack", explode(lit(list(SLACK_FACTORS))))
    candidates = candidates.groupBy("stratum", "slack").agg(
        count_if("good").alias("n_good"),
        count_if(col("good") & is_rejected).alias("good_rejected"),
        count_if(~col("good") & ~is_rejected).alias("bad_kept"),
    )
    candidates = map_batches(
        candidates,
        _add_risk_bounds,
        f"{candidates.schema.toDDL()}, risk_bound double",
        level,
    )
    cost = col("good_rejected") * limit.caution + col("bad_kept")
    best = min_by(struct("slack", "risk_bound"), struct(cost, -col("slack")))
    certified = candidates.filter(col("risk_bound") <= limit.false_rejection)
    return (
        certified.groupBy("stratum").agg(best.alias("best")).select("stratum", "best.*")
    )


def clopper_pearson_upper_bound(failures: int, trials: int, level: float) -> float:
    """Return the Clopper-Pearson upper bound: the rate at which P(X <= `failures`) is `level`."""
    if failures >= trials:
        return 1.0
    counts = np.arange(failures + 1)
    log_binom_coeffs = np.append(
        0, np.cumsum(np.log((trials - counts[:-1]) / counts[1:]))
    )
    low, high = 0.0, 1.0
    for _ in range(40):
        rate = (low + high) / 2
        pmf = np.exp(
            log_binom_coeffs
            + counts * math.log(rate)
            + (trials - counts) * math.log1p(-rate)
        )
        low, high = (rate, high) if pmf.sum() > level else (low, rate)
    return high


def _add_risk_bounds(batches: Batches, level: float) -> Batches:
    for batch in batches:
        counts = zip(batch["good_rejected"].to_pylist(), batch["n_good"].to_pylist())
        bounds = [
            clopper_pearson_upper_bound(failures, trials, level)
            for failures, trials in counts
        ]
        yield batch.append_column("risk_bound", pa.array(bounds, pa.float64()))


def _signal_ratio(name: str) -> Column:
    numerator, denominator = SIGNALS[name]
    return expr(f"{numerator} / greatest({denominator}, 1)")


def _failed_rules(cutoffs: dict[str, float]) -> Column:
    """Return an array of signals exceeding their cutoff times `slack`; empty if `slack` is null."""
    violations = (
        when(_signal_ratio(name) > cutoff * col("slack"), name)
        for name, cutoff in cutoffs.items()
    )
    return array_compact(array(lit(None).cast("string"), *violations))
