"""Audit source CSV files for row and column counts, missing values and usage status."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    flatten,
    forall,
    lit,
    size,
    transform,
    when,
)

from wardwatch.functions import csv_text
from wardwatch.functions.values import (
    is_integer_text,
    is_number_text,
    evaluate_once,
    translate,
)
from wardwatch.runtime import materialize, run_concurrently, create_literal_df
from wardwatch.sources.inputs import repartition_for_parallelism
from wardwatch.sources.table import Table

logger = logging.getLogger(__name__)

USED = "USED"
EXCLUDED = "EXCLUDED"
UNKNOWN = "UNKNOWN"

# Whether each dataset is used for model training or was reviewed and excluded.
CATALOGUE = {
    "ward_monitoring": USED,
    "vital_surveys": USED,
    "wearable_health": USED,
    "device_targets": USED,
    "oxygen_therapy": USED,
    "spot_checks": USED,
    "heart_rate_series": USED,
    "screen_habits": EXCLUDED,
    "room_climate": EXCLUDED,
    "visit_billing": EXCLUDED,
}


def parse_files(files_df: DataFrame) -> DataFrame:
    """Parse each `.csv` file into a `header` and `records`, as arrays of cells.

    Both are null if the file is not `readable`: it has no content or header, has an unclosed
    quote, or has a record with more cells than its header.
    """
    csv_files_df = repartition_for_parallelism(
        files_df.filter("endswith(file_name, '.csv')"), "file_id"
    )
    lines = when(
        csv_text.has_balanced_quotes("content"),
        transform(csv_text.split_records("content"), csv_text.split_cells),
    )
    fits_header = (
        "size(lines) > 0 AND forall(lines, cells -> size(cells) <= size(get(lines, 0)))"
    )
    return (
        csv_files_df.withColumn("lines", evaluate_once(lines))
        .withColumn("readable", expr(f"coalesce({fits_header}, false)"))
        .selectExpr(
            "file_id",
            "dataset",
            "file_name",
            "readable",
            "IF(readable, lines[0], NULL) AS header",
            "IF(readable, slice(lines, 2, size(lines)), NULL) AS records",
        )
    )


def file_report(
    parsed_df: DataFrame, catalogue: Mapping[str, str] = CATALOGUE
) -> DataFrame:
    """Return one summary row per parsed file, with its dataset's status from `catalogue`."""
    non_missing_count = size(
        F.filter(flatten("records"), lambda cell: ~csv_text.is_missing(cell))
    )
    row_count = expr("IF(readable, bigint(size(records)), NULL)")
    column_count = expr("IF(readable, size(header), NULL)")
    return parsed_df.select(
        "file_id",
        "dataset",
        "file_name",
        coalesce(translate("dataset", catalogue), lit(UNKNOWN)).alias("status"),
        "readable",
        row_count.alias("row_count"),
        column_count.alias("column_count"),
        expr("header AS column_names"),
        (row_count * column_count - non_missing_count).alias("missing_cells"),
    )


def profile_columns(parsed_df: DataFrame) -> DataFrame:
    """Count missing values and infer the type ('integer', 'float', 'text') per readable column."""
    cells = expr("transform(records, record -> get(record, place))")
    inferred_type = (
        when(expr("row_count = 0"), "text")
        .when(expr("missing_count = 0") & forall("present", is_integer_text), "integer")
        .when(forall("present", is_number_text), "float")
        .otherwise("text")
    )
    return (
        parsed_df.selectExpr(
            "file_id", "records", "posexplode(header) AS (place, column_name)"
        )
        .withColumn("present", F.filter(cells, lambda cell: ~csv_text.is_missing(cell)))
        .withColumn("row_count", size("records"))
        .withColumn("missing_count", expr("bigint(row_count - size(present))"))
        .select(
            "file_id",
            expr("place + 1 AS column_no"),
            "column_name",
            "missing_count",
            expr("try_divide(100 * missing_count, row_count) AS missing_percent"),
            inferred_type.alias("kind"),
        )
    )


def status_totals(report_df: DataFrame) -> DataFrame:
    """Aggregate a `file_report` into file, row and missing cell counts for all three statuses."""
    statuses_df = create_literal_df(
        report_df.sparkSession, [(USED,), (EXCLUDED,), (UNKNOWN,)], "status string"
    )
    return (
        report_df.unionByName(statuses_df, allowMissingColumns=True)
        .groupBy("status")
        .agg(
            expr("count(file_id) AS file_count"),
            expr("count_if(NOT readable) AS unreadable_count"),
            expr("coalesce(sum(row_count), 0) AS row_count"),
            expr("coalesce(sum(missing_cells), 0) AS missing_cells"),
            expr("count(DISTINCT dataset) AS dataset_count"),
        )
    )


def audit(
    files_df: DataFrame, output_dir: str, catalogue: Mapping[str, str] = CATALOGUE
) -> DataFrame:
    """Write the `files`, `columns` and `totals` audit tables, and return the `files` table."""
    spark = files_df.sparkSession
    parsed_df = materialize(parse_files(files_df))

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return Table(spark, f"{output_dir}/{name}").replace(df).read()

    report_df = file_report(parsed_df, catalogue)
    tables = {
        "files": report_df,
        "totals": status_totals(report_df),
        "columns": profile_columns(parsed_df),
    }
    report_df, totals_df, _ = run_concurrently(
        spark, (partial(write_table, *item) for item in tables.items())
    )
    if unreadable_count := sum(row.unreadable_count for row in totals_df.collect()):
        logger.warning(
            "%d files are unreadable; see %s/files.", unreadable_count, output_dir
        )
    return report_df
