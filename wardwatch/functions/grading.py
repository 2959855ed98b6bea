"""Clinical grading of vitals.

A grade is a number from 0 to 3 and indexes `STATUSES`. There are two rule sets: the serving
thresholds grade sensor readings, and the training bands label the study rows used for model
training. They differ on low blood pressure, low glucose and values between two bands.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr, get, greatest, least, lit

STATUSES = ("NORMAL", "WARNING", "CRITICAL", "EMERGENCY")
# The risk score and the display colour of each status.
STATUS_RISKS = (20.0, 50.0, 75.0, 92.0)
STATUS_COLORS = ("#28a745", "#fd7e14", "#dc3545", "#7b0000")

# Inclusive upper bound of each risk level; any higher score is CRITICAL.
RISK_LEVELS = {"LOW": 30, "MEDIUM": 55, "HIGH": 75}

# Serving thresholds: the conditions under which a vital reaches WARNING, CRITICAL and EMERGENCY.
SERVING_THRESHOLDS = {
    "heart_rate": (["< 60", "> 100"], ["< 50", "> 130"], ["< 40", "> 150"]),
    "spo2": (["< 95"], ["< 90"], ["< 85"]),
    "temperature": (["< 36", "> 37.8"], [">= 39"], ["< 35", ">= 40"]),
    "systolic_bp": (["> 140"], ["> 160"], ["< 80", "> 200"]),
    "diastolic_bp": (["> 90"], ["> 100"], ["< 50", "> 130"]),
    "respiratory_rate": (["< 12", "> 20"], ["< 10", "> 30"], ["< 8", "> 35"]),
    "glucose_level": (["> 140"], ["> 180"], ["< 50", "> 250"]),
}
GRADED_VITALS = tuple(SERVING_THRESHOLDS)

Ranges = list[tuple[float, float]]


class Bands(NamedTuple):
    """Inclusive value ranges for one vital. A value outside all of them is EMERGENCY."""

    normal: Ranges
    warning: Ranges
    critical: Ranges
    otherwise_warning: Ranges


# Training bands of each vital.
TRAINING_BANDS = {
    "heart_rate": Bands(
        [(60, 100)], [(50, 59), (101, 130)], [(40, 49), (131, 150)], []
    ),
    "spo2": Bands([(95, float("inf"))], [(90, 94)], [(85, 89)], []),
    "temperature": Bands([(36, 37.8)], [(35, 35.9), (37.9, 38.9)], [(39, 39.9)], []),
    "systolic_bp": Bands([(90, 140)], [(141, 160)], [(161, 200)], [(80, 200)]),
    "diastolic_bp": Bands([(60, 90)], [(91, 100)], [(101, 130)], [(50, 130)]),
    "respiratory_rate": Bands([(12, 20)], [(10, 11), (21, 30)], [(8, 9), (31, 35)], []),
    "glucose_level": Bands([(70, 140)], [(141, 180)], [(181, 250)], [(50, 250)]),
}

# Heart rate adjustments (bpm) for the rule-based forecast; the first match per vital applies.
FORECAST_ADJUSTMENTS = {
    "spo2": {"< 90": 3.0, "< 95": 1.5},
    "temperature": {">= 39": 2.0, ">= 38": 1.0, "< 35.5": 1.0},
    "respiratory_rate": {">= 30": 1.5, "<= 10": -1.0},
}
FORECAST_RANGE = (30.0, 190.0)


def _build_case_when(cases: Iterable[tuple[str, object]], otherwise: object) -> str:
    branches = " ".join(
        f"WHEN {condition} THEN {result!r}" for condition, result in cases
    )
    return f"CASE {branches} ELSE {otherwise!r} END"


def _lookup_by_grade(grade: Column, values: Iterable[str]) -> Column:
    return get(expr(f"array({', '.join(values)})"), grade)


def threshold_grade(vital: str) -> Column:
    """Return the highest grade whose serving threshold the vital meets, or 0 if it is null."""
    cases = [
        (f"{vital} {condition}", grade)
        for grade, conditions in enumerate(SERVING_THRESHOLDS[vital], start=1)
        for condition in conditions
    ]
    return expr(_build_case_when(reversed(cases), otherwise=0))


def band_grade(vital: str) -> Column:
    """Return the grade of the training band containing the vital, preserving nulls."""
    cases = [
        (f"{vital} >= double('{low}') AND {vital} <= double('{high}')", grade)
        for grade, ranges in zip((0, 1, 2, 1), TRAINING_BANDS[vital], strict=True)
        for low, high in ranges
    ]
    return expr(f"IF({vital} IS NULL, NULL, {_build_case_when(cases, otherwise=3)})")


def worst_band() -> Column:
    """Return the highest training band grade across a row's vitals, treating nulls as NORMAL."""
    return greatest(lit(0), *map(band_grade, GRADED_VITALS))


def escalate_for_fall(grade: Column) -> Column:
    """If a fall was detected, raise the grade by one, to at least CRITICAL and at most EMERGENCY."""
    fall_flag = expr("coalesce(int(fall_detected), 0)")
    return least(greatest(grade + fall_flag, fall_flag * 2), lit(3))


def serving_grade() -> Column:
    """Grade a row using the serving thresholds, escalating for a fall."""
    return escalate_for_fall(greatest(*map(threshold_grade, GRADED_VITALS)))


def training_grade() -> Column:
    """Grade a row using the training bands, escalating for a fall."""
    return escalate_for_fall(worst_band())


def grade_to_status(grade: Column) -> Column:
    """Map a grade to its status name."""
    return _lookup_by_grade(grade, map(repr, STATUSES))


def grade_to_risk_score(grade: Column) -> Column:
    """Map a grade to its fallback risk score, used when no model or label provides one."""
    return _lookup_by_grade(grade, (f"{risk}D" for risk in STATUS_RISKS))


def grade_to_color(grade: Column) -> Column:
    """Map a grade to its display colour."""
    return _lookup_by_grade(grade, map(repr, STATUS_COLORS))


def risk_level(score_col: str = "risk_score") -> Column:
    """Bucket a risk score into LOW, MEDIUM, HIGH or CRITICAL. Null maps to LOW."""
    cases = [
        (f"coalesce({score_col}, 0) <= {limit}", level)
        for level, limit in RISK_LEVELS.items()
    ]
    return expr(_build_case_when(cases, otherwise="CRITICAL"))


def rule_forecast() -> Column:
    """Forecast the next heart rate as the current one plus rule-based adjustments; null if missing."""
    adjustments = [
        _build_case_when(
            ((f"{vital} {condition}", delta) for condition, delta in rules.items()),
            otherwise=0.0,
        )
        for vital, rules in FORECAST_ADJUSTMENTS.items()
    ]
    total = " + ".join(f"double({term})" for term in ("heart_rate", *adjustments))
    low, high = FORECAST_RANGE
    return expr(
        f"IF(heart_rate IS NULL, NULL, least(greatest({total}, {low}), {high}))"
    )
