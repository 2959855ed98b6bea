"""Rules that determine which alerts trigger a notification to doctors."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from wardwatch.functions.alerts import FALL, SERIOUS_LEVELS
from wardwatch.functions.times import MINUTE
from wardwatch.operators import cooldown
from wardwatch.operators.joins import broadcast_if_small
from wardwatch.operators.throttle import Throttle

# Cooldowns are tracked per patient and alert type.
COOLDOWN_KEY = ("patient_id", "alert_type")
ALERT_KEY = (*COOLDOWN_KEY, "alert_time")
# The doctors table is configuration and must stay small: every notification goes to every doctor.
MAX_DOCTORS = 10_000


@dataclass(frozen=True)
class NotificationPolicy:
    """Settings that determine whether an alert triggers a notification.

    Set `cooldown_minutes` to 0 or `hourly_cap` to None to disable that limit.
    """

    cooldown_minutes: float = 5
    hourly_cap: int | None = 20
    minimum_risk: float = 70
    always_on_fall: bool = True

    @property
    def wait(self) -> int:
        """The cooldown in microseconds."""
        return round(self.cooldown_minutes * MINUTE)

    @property
    def memory(self) -> int:
        """The lookback in microseconds: how long a notification can suppress later alerts."""
        return self.wait if self.hourly_cap is None else self.throttle.memory

    @property
    def throttle(self) -> Throttle:
        """The alert rate limiter that combines the cooldown and the hourly cap."""
        return Throttle(COOLDOWN_KEY, "alert_time", self.wait, self.hourly_cap)

    def admits(self, severities: Sequence[str] = SERIOUS_LEVELS) -> Column:
        """Build the severity and risk filter for alerts. A null risk score passes the risk check."""
        passes_risk_check = col("risk_score").isNull() | (
            col("risk_score") >= self.minimum_risk
        )
        if self.always_on_fall:
            passes_risk_check |= col("alert_type") == FALL
        return col("alert_severity").isin(list(severities)) & passes_risk_check


DEFAULT_POLICY = NotificationPolicy()


@dataclass(frozen=True)
class Audience:
    """The first doctor's subscribed severities, and all non-blank email addresses by doctor ID."""

    severities: Sequence[str]
    addresses: Sequence[tuple[int, str]]

    @classmethod
    def of(cls, doctors_df: DataFrame) -> "Audience":
        """Build an audience from the doctors table. An empty table yields no severities."""
        rows = doctors_df.orderBy("doctor_id").take(MAX_DOCTORS + 1)
        if len(rows) > MAX_DOCTORS:
            raise ValueError(
                f"A notification cannot go to more than {MAX_DOCTORS} doctors."
            )
        severities = rows[0].receives_severity if rows else []
        addresses = ((row.doctor_id, (row.email or "").strip(" ")) for row in rows)
        return cls(
            (
                SERIOUS_LEVELS
                if severities is None
                else [level for level in severities if level is not None]
            ),
            [(doctor_id, address) for doctor_id, address in addresses if address],
        )


def select_passed_alerts(alerts_df: DataFrame, passed_df: DataFrame) -> DataFrame:
    """Return the full alert rows matching `passed_df`, with `alert_time` renamed to `sent_at`."""
    sent_df = alerts_df.join(broadcast_if_small(passed_df), list(ALERT_KEY))
    return sent_df.withColumnRenamed("alert_time", "sent_at")


def apply_cooldown(
    alerts_df: DataFrame,
    policy: NotificationPolicy = DEFAULT_POLICY,
    history_df: DataFrame | None = None,
) -> DataFrame:
    """Return alerts that pass the cooldown, ignoring the hourly cap. Reads `alerts_df` twice.

    `history_df` holds notifications from previous runs. Each suppresses alerts before and after it.
    """
    events_df = alerts_df.select(*ALERT_KEY)
    if history_df is not None:
        passed_df = history_df.withColumnRenamed("sent_at", "alert_time")
        events_df = cooldown.filter_outside_cooldown(
            events_df, passed_df, COOLDOWN_KEY, "alert_time", policy.wait
        )
    return select_passed_alerts(
        alerts_df, cooldown.passing(events_df, COOLDOWN_KEY, "alert_time", policy.wait)
    )


def apply_throttle(
    alerts_df: DataFrame,
    policy: NotificationPolicy = DEFAULT_POLICY,
    history_df: DataFrame | None = None,
) -> DataFrame:
    """Return alerts that pass both the cooldown and the cap. Reads `alerts_df` several times.

    `history_df` holds notifications from previous runs and must cover at least `policy.memory`.
    """
    if policy.hourly_cap is None:
        sent_df = apply_cooldown(alerts_df, policy, history_df)
        return sent_df.withColumn("counter_started_at", col("sent_at"))
    if history_df is not None:
        history_df = history_df.withColumnRenamed("sent_at", "alert_time")
    return select_passed_alerts(
        alerts_df, policy.throttle.passing(alerts_df, history_df)
    )
