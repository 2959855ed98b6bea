"""Evaluation metrics for classifiers, regressors and detectors. Division by zero returns 0."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

_SCORE_COLUMNS = ("precision_score", "recall_score", "f1_score")


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def _score_expressions(true_positives: str, predicted: str, actual: str) -> list[str]:
    return [
        f"{_safe_divide_sql(true_positives, predicted)} AS precision_score",
        f"{_safe_divide_sql(true_positives, actual)} AS recall_score",
        f"{_safe_divide_sql(f'2 * {true_positives}', f'{predicted} + {actual}')} AS f1_score",
    ]


def _unpivot_predictions(
    df: DataFrame, label_sql: str, predictions: Mapping[str, str]
) -> DataFrame:
    """Unpivot to one (truth, method, prediction) row per input row and method."""
    stack_args = ", ".join(
        f"'{method}', {prediction}" for method, prediction in predictions.items()
    )
    stack_sql = f"stack({len(predictions)}, {stack_args}) AS (method, prediction)"
    return df.selectExpr(f"{label_sql} AS truth", stack_sql)


def confusion_counts(df: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Count the rows for each observed (truth, prediction) pair."""
    return df.groupBy(
        col(label_col).alias("truth"), col(prediction_col).alias("prediction")
    ).count()


def classification_report(confusion_df: DataFrame) -> DataFrame:
    """Compute per-class scores, macro and weighted averages, and accuracy from `confusion_counts`."""
    truth_struct = (
        "struct(truth AS label, count AS support, 0L AS predicted, 0L AS hits)"
    )
    prediction_struct = """struct(prediction AS label, 0L AS support, count AS predicted,
                              IF(truth = prediction, count, 0) AS hits)"""
    class_scores_df = (
        confusion_df.selectExpr(f"inline(array({truth_struct}, {prediction_struct}))")
        .groupBy("label")
        .agg(
            *(
                expr(f"sum({name}) AS {name}")
                for name in ("support", "predicted", "hits")
            )
        )
        .selectExpr(
            "label",
            "support",
            "hits",
            *_score_expressions("hits", "predicted", "support"),
        )
    )
    macro_sql = ", ".join(f"avg({name}) AS {name}" for name in _SCORE_COLUMNS)
    weighted_sql = ", ".join(
        f"sum({name} * support) / sum(support) AS {name}" for name in _SCORE_COLUMNS
    )
    report_sql = f"""concat(
        collect_list(struct(label, support, {", ".join(_SCORE_COLUMNS)})),
        array(struct('macro' AS label, sum(support) AS support, {macro_sql}),
              struct('weighted' AS label, sum(support) AS support, {weighted_sql}))) AS report"""
    return (
        class_scores_df.selectExpr(report_sql, "sum(hits) / sum(support) AS accuracy")
        .filter("accuracy IS NOT NULL")
        .selectExpr("inline(report)", "accuracy")
    )


def regression_errors(
    df: DataFrame, label_col: str, predictions: Mapping[str, str]
) -> DataFrame:
    """Compute pair_count, mae, rmse and r2 per method. `predictions` maps methods to columns.

    If the label is constant, r2 is 1 for perfect predictions and 0 otherwise.
    """
    prediction_exprs = {
        method: f"double({column})" for method, column in predictions.items()
    }
    return (
        _unpivot_predictions(df, f"double({label_col})", prediction_exprs)
        .groupBy("method")
        .agg(
            expr("count(*) AS pair_count"),
            expr("avg(abs(prediction - truth)) AS mae"),
            expr("avg(pow(prediction - truth, 2)) AS mse"),
            expr("IF(min(truth) = max(truth), NULL, var_pop(truth)) AS spread"),
        )
        .selectExpr(
            "method",
            "pair_count",
            "mae",
            "sqrt(mse) AS rmse",
            "coalesce(1 - try_divide(mse, spread), double(mse = 0)) AS r2",
        )
    )


def detection_scores(
    df: DataFrame, label_sql: str, flags: Mapping[str, str]
) -> DataFrame:
    """Compute confusion matrix counts and scores for each method, even if `df` is empty.

    `label_sql` and the values of `flags` are SQL predicates.
    """
    counts_sql = ", ".join(
        f"""struct('{method}' AS method,
                   count_if(({flag}) AND ({label_sql})) AS true_positives,
                   count_if(({flag}) AND NOT ({label_sql})) AS false_positives,
                   count_if(NOT ({flag}) AND ({label_sql})) AS false_negatives,
                   count_if(NOT ({flag}) AND NOT ({label_sql})) AS true_negatives)"""
        for method, flag in flags.items()
    )
    flagged = "true_positives + false_positives"
    actual = "true_positives + false_negatives"
    return (
        df.selectExpr(f"array({counts_sql}) AS counts")
        .selectExpr("inline(counts)")
        .selectExpr(
            "*",
            f"{_safe_divide_sql(flagged, f'{flagged} + false_negatives + true_negatives')} AS flagged_ratio",
            *_score_expressions("true_positives", flagged, actual),
        )
    )
