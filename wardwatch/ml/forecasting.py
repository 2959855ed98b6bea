"""Forecast heart rates from patient history. Without a model, repeat the last observed value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from wardwatch.functions.times import HOUR, block_start
from wardwatch.ml.features import LAG_FEATURES, input_array
from wardwatch.ml.registry import Model
from wardwatch.monitoring.readings import READING_KEY, deduplicate_vitals
from wardwatch.operators.ranking import top_n_per_key
from wardwatch.operators.sequences import with_lags


def select_heart_rates(events_df: DataFrame) -> DataFrame:
    """Return the key and heart rate of each deduplicated reading with a non-null heart rate."""
    rates_df = deduplicate_vitals(events_df).select(*READING_KEY, "heart_rate")
    return rates_df.filter("heart_rate IS NOT NULL")


def get_latest_heart_rates(rates_df: DataFrame, limit: int) -> DataFrame:
    """Collect up to `limit` of each patient's latest readings into `recent`.

    `recent` is an array of (reading_time, heart_rate) structs, sorted newest first.
    """
    latest_df = top_n_per_key(rates_df, ["patient_id"], ["reading_time"], limit)
    return latest_df.groupBy("patient_id").agg(
        expr(
            "sort_array(collect_list(struct(reading_time, heart_rate)), false) AS recent"
        )
    )


def forecast_one_step(rates_df: DataFrame, model: Model | None) -> DataFrame:
    """Return five lags and the predicted next heart rate for each reading with four prior ones."""
    current_col, *prior_cols = LAG_FEATURES
    lagged_df = with_lags(
        rates_df.withColumnRenamed("heart_rate", current_col),
        ["patient_id"],
        "reading_time",
        block_start("reading_time", HOUR),
        {
            name: (current_col, offset)
            for offset, name in enumerate(prior_cols, start=1)
        },
    ).filter(f"{prior_cols[-1]} IS NOT NULL")
    return _predict(model, lagged_df, input_array(LAG_FEATURES), "rate").selectExpr(
        *READING_KEY, *LAG_FEATURES, "round(rate, 1) AS predicted_next_heart_rate"
    )


def forecast_multi_step(
    rates_df: DataFrame, model: Model | None, steps: int
) -> DataFrame:
    """Forecast `steps` heart rates per patient, using each prediction as the next step's lag 1."""
    num_lags = len(LAG_FEATURES)
    df = (
        get_latest_heart_rates(rates_df, num_lags)
        .filter(f"size(recent) = {num_lags}")
        .selectExpr(
            "patient_id",
            "recent[0].reading_time AS last_reading_time",
            "CAST(recent.heart_rate AS ARRAY<DOUBLE>) AS lags_1",
        )
    )
    # Use a single UDF where possible: chained predictions each need a Python worker per task.
    forecast = model.fed_back(col("lags_1"), steps) if model else None
    df = df if forecast is None else df.withColumn("ahead", forecast)
    step_structs = []
    for step in range(1, steps + 1):
        lags_col = f"lags_{step}"
        rate_col = f"rate_{step}"
        next_lags_sql = f"array_prepend(slice({lags_col}, 1, {num_lags - 1}), {rate_col}) AS lags_{step + 1}"
        if forecast is None:
            df = _predict(model, df, col(lags_col), rate_col)
        else:
            df = df.withColumn(rate_col, col("ahead")[step - 1])
        df = df.selectExpr("*", next_lags_sql)
        step_structs.append(
            f"struct({step} AS step, {lags_col} AS lags, {rate_col} AS predicted_rate)"
        )
    return df.selectExpr("*", f"inline(array({', '.join(step_structs)}))").selectExpr(
        "patient_id",
        "step",
        "last_reading_time",
        "lags_1 AS start_lags",
        "lags",
        "predicted_rate",
    )


def _predict(
    model: Model | None, df: DataFrame, lags: Column, output_col: str
) -> DataFrame:
    return (
        model.predict(df, lags, output_col)
        if model
        else df.withColumn(output_col, lags[0])
    )
