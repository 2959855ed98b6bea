"""Clinical reports over readings and alerts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, get, lag, lit, posexplode

from wardwatch.functions import grading
from wardwatch.functions.alerts import FALL
from wardwatch.functions.times import HOUR, MINUTE, block_start, utc_date
from wardwatch.monitoring.readings import IS_VITALS, is_valid_event
from wardwatch.operators.sequences import runs

# Maximum gap between a patient's consecutive alerts within one episode.
EPISODE_GAP = 5 * MINUTE


def vital_bands(readings: DataFrame) -> DataFrame:
    """Count readings per patient, vital sign and training band."""
    grade = col("grade")
    grades = array(*map(grading.band_grade, grading.GRADED_VITALS))
    return (
        readings.select("patient_id", posexplode(grades).alias("vital_no", "grade"))
        .filter(grade.isNotNull())
        .groupBy("patient_id", "vital_no", "grade")
        .agg(expr("count(*) AS reading_count"))
        .select(
            "patient_id",
            get(lit(list(grading.GRADED_VITALS)), "vital_no").alias("vital"),
            grading.grade_to_status(grade).alias("band"),
            "reading_count",
            grading.grade_to_color(grade).alias("color"),
        )
    )


def alert_episodes(alerts: DataFrame) -> DataFrame:
    """Sessionize each patient's serious alerts into episodes so staff can review them together."""
    alert_metrics = alerts.selectExpr(
        "patient_id",
        "alert_time",
        "1L AS alert_count",
        f"bigint(alert_type = '{FALL}') AS fall_count",
        "alert_severity = 'CRITICAL' AS is_critical",
        "spo2 AS min_spo2",
        "heart_rate AS max_heart_rate",
    )
    aggregations = {
        "alert_count": F.sum,
        "fall_count": F.sum,
        "is_critical": F.max,
        "min_spo2": F.min,
        "max_heart_rate": F.max,
    }
    hour = block_start("alert_time", HOUR)
    episodes = runs(
        alert_metrics,
        ["patient_id"],
        "alert_time",
        hour,
        aggregations,
        max_gap=EPISODE_GAP,
    )
    return episodes.selectExpr(
        "patient_id",
        "started_at",
        "ended_at",
        "alert_count",
        "fall_count",
        "IF(is_critical, 'CRITICAL', 'HIGH') AS worst_severity",
        "min_spo2",
        "max_heart_rate",
    )


def daily_summary(scored: DataFrame) -> DataFrame:
    """Summarize monitored time, vitals, statuses and status changes per patient and UTC date.

    Readings are pre-aggregated by hour, so each patient's daily rollup combines at most 24 rows.
    """
    count_cols = {f"{status.lower()}_count": status for status in grading.STATUSES}
    hour_window = Window.partitionBy("patient_id", "hour").orderBy("reading_time")
    hourly_stats = (
        scored.withColumns(
            {
                "reading_date": utc_date("reading_time"),
                "hour": block_start("reading_time", HOUR),
                "minute": block_start("reading_time", MINUTE),
            }
        )
        .withColumns(
            {
                "opens_minute": ~lag("minute")
                .over(hour_window)
                .eqNullSafe(col("minute")),
                "changes": lag("rule_status").over(hour_window) != col("rule_status"),
            }
        )
        .groupBy("patient_id", "hour", "reading_date")
        .agg(
            expr("count(*) AS reading_count"),
            expr("count_if(opens_minute) AS monitored_minutes"),
            expr("sum(heart_rate) AS rate_total"),
            expr("count(heart_rate) AS rate_count"),
            expr("min(spo2) AS min_spo2"),
            expr("max(temperature) AS max_temperature"),
            *(
                expr(f"count_if(rule_status = '{s}') AS {name}")
                for name, s in count_cols.items()
            ),
            expr("count_if(changes) AS changes"),
            expr("min_by(rule_status, reading_time) AS first_status"),
            expr("max_by(rule_status, reading_time) AS last_status"),
        )
    )
    day_window = Window.partitionBy("patient_id", "reading_date").orderBy("hour")
    return (
        hourly_stats.withColumn("status_before", lag("last_status").over(day_window))
        .groupBy("patient_id", "reading_date")
        .agg(
            expr("sum(reading_count) AS reading_count"),
            expr("sum(monitored_minutes) AS monitored_minutes"),
            expr("try_divide(sum(rate_total), sum(rate_count)) AS avg_heart_rate"),
            expr("min(min_spo2) AS min_spo2"),
            expr("max(max_temperature) AS max_temperature"),
            *(expr(f"sum({name}) AS {name}") for name in count_cols),
            expr(
                "sum(changes) + count_if(first_status != status_before) AS status_changes"
            ),
        )
    )


def fleet_overview(events: DataFrame) -> DataFrame:
    """Count vitals rows per UTC date, with approximate patient counts and heart rate quantiles.

    The HyperLogLog patient counts have a standard error below 1%, and the quantiles have a rank
    error of at most 0.1%.
    """
    return (
        events.filter(is_valid_event())
        .filter(IS_VITALS)
        .groupBy(utc_date("event_time").alias("reading_date"))
        .agg(
            expr("count(*) AS row_count"),
            expr("hll_sketch_agg(xxhash64(patient_id), 14) AS patients"),
            expr(
                "approx_percentile(heart_rate, array(0.05, 0.5, 0.95), 1000) AS rates"
            ),
        )
        .selectExpr(
            "reading_date",
            "row_count",
            "hll_sketch_estimate(patients) AS patient_estimate",
            "rates[0] AS heart_rate_p05",
            "rates[1] AS heart_rate_p50",
            "rates[2] AS heart_rate_p95",
        )
    )
