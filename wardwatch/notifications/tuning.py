"""What-if analysis of notifications under alternative settings or scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from wardwatch.datasets.study import ROW_KEY, with_status
from wardwatch.functions.alerts import with_alert
from wardwatch.functions.grading import risk_level
from wardwatch.functions.times import MINUTE
from wardwatch.notifications.policy import (
    COOLDOWN_KEY,
    DEFAULT_POLICY,
    NotificationPolicy,
)
from wardwatch.operators.cooldown import compute_cooldown_blocks


def compare_cooldowns(
    alerts_df: DataFrame, cooldown_minutes: Sequence[int]
) -> DataFrame:
    """Count alerts, notifications and patients per cooldown and alert type, with no hourly cap."""
    scenarios_df = alerts_df.withColumn(
        "cooldown_minutes", explode(lit(list(cooldown_minutes)))
    )
    keys = ["cooldown_minutes", *COOLDOWN_KEY]
    return (
        compute_cooldown_blocks(
            scenarios_df, keys, "alert_time", expr(f"cooldown_minutes * {MINUTE}L")
        )
        .groupBy(keys)
        .agg(expr("sum(size(times)) AS alerts"), expr("sum(size(passed)) AS sent"))
        .groupBy("cooldown_minutes", "alert_type")
        .agg(
            expr("sum(alerts) AS alert_count"),
            expr("sum(sent) AS sent_count"),
            expr("count(*) AS patient_count"),
            expr("max(sent) AS max_sent_per_patient"),
        )
    )


def backtest(
    unified_df: DataFrame, policy: NotificationPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Derive each study row's alert from its labels and flag whether it would be sent."""
    scored_df = with_status(unified_df).withColumns(
        {
            "predicted_status": col("status"),
            "fall_detected": expr("fall_detected = 1"),
            "is_anomaly": expr("anomaly_flag <=> 1"),
            "risk_level": risk_level(),
        }
    )
    alerts_df = with_alert(scored_df).withColumn("would_notify", policy.admits())
    return alerts_df.select(
        *ROW_KEY, "risk_level", "alert_type", "alert_severity", "would_notify"
    )
