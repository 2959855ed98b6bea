"""Splittable reader for multiline CSV files of any size, using one task per file block.

Spark's CSV reader cannot split a file whose fields may contain line breaks, so this module reads
files line by line. Record boundaries are computed per block for both possible initial quote states,
then a prefix scan over the block summaries resolves the actual state. In `ends`, `quoted` and
`starts`, index 0 assumes a start outside quotes and index 1 a start inside quotes.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, expr, last, lit, when

from wardwatch.functions.csv_text import has_balanced_quotes, split_cells
from wardwatch.operators.joins import look_up, total_bytes
from wardwatch.runtime import materialize, materialize_with_metrics

_BLOCK_KEY = ["file_id", "block"]


def read_records(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    """Return the `.csv` files at `location` (file_id, file_name) and their parsed records.

    Records have file_id, record_no and `cells`; the header is record 0. A file with an unterminated
    quote yields no records. See `csv_text` for the CSV dialect.
    """
    lines_df = materialize(_lines(spark, location))
    blocks_df, size_bytes = materialize_with_metrics(_blocks(lines_df), total_bytes())
    lookup_df = blocks_df.drop("file_name")
    lines_df = look_up(lines_df, lookup_df, size_bytes, _BLOCK_KEY, ["line_id"]).filter(
        "is_closed"
    )
    # A carriage return is part of the line terminator only when followed by a line feed.
    is_crlf = (
        "endswith(line, '\\r') AND ends[quoted[entry]] = 0 AND NOT line_id <=> unended"
    )
    lines_df = lines_df.selectExpr(
        "file_id",
        "line_id",
        f"IF({is_crlf}, left(line, length(line) - 1), line) AS line",
        "quoted[entry] = 1 AS continues",
        "earlier + starts[entry] + int(line = '\\r' AND line_id <=> unended) - 1 AS record_no",
        "block",
    )
    text_expr = "array_join(array_sort(collect_list(struct(block, line_id, line))).line, '\\n') AS text"
    records = lines_df.filter("continues OR line != ''").groupBy("file_id", "record_no")
    records = records.agg(expr(text_expr)).withColumn("cells", split_cells(col("text")))
    return blocks_df.select("file_id", "file_name").distinct(), materialize(
        records.drop("text")
    )


def _lines(spark: SparkSession, location: str) -> DataFrame:
    """Read lines with their start (`quoted`) and end (`ends`) quote states.

    `starts` is the running count of record starts within the block.
    """
    raw_df = spark.read.text(location, lineSep="\n", recursiveFileLookup=True)
    lines_df = raw_df.filter("endswith(_metadata.file_name, '.csv')").selectExpr(
        "xxhash64(_metadata.file_path) AS file_id",
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.file_size",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS line_id",
        "octet_length(value) + 1 AS n_bytes",
        "make_valid_utf8(value) AS line",
    )
    prefixed_lines = {
        "outside": concat(lit("\n"), "line"),
        "inside": concat(lit('"'), "line"),
    }
    end_states = array(
        *((~has_balanced_quotes(name)).cast("int") for name in prefixed_lines)
    )
    end_states = when(col("line").contains('"'), end_states).otherwise(lit([0, 1]))
    block_window = Window.partitionBy(_BLOCK_KEY).orderBy("line_id")
    lines_df = _with_quote_state(
        lines_df.withColumns(prefixed_lines)
        .withColumn("ends", end_states)
        .drop(*prefixed_lines),
        block_window,
    )
    start_counts = (
        expr(f"count_if(quoted[{n}] = 0 AND line NOT IN ('', '\\r'))") for n in (0, 1)
    )
    return lines_df.withColumn(
        "starts", array(*(count.over(block_window) for count in start_counts))
    )


def _blocks(lines_df: DataFrame) -> DataFrame:
    """Resolve each block's initial quote state (`entry`) and record offset (`earlier`).

    `unended` identifies the file's last line if it has no trailing line feed.
    """
    summaries_df = lines_df.groupBy(*_BLOCK_KEY, "file_name", "file_size").agg(
        expr("max_by(array(ends[quoted[0]], ends[quoted[1]]), line_id) AS ends"),
        expr("max_by(starts, line_id) AS starts"),
        expr("max(line_id) AS last_line"),
        expr("sum(n_bytes) AS n_bytes"),
    )
    file_window = Window.partitionBy("file_id")
    ordered_window = file_window.orderBy("block")
    # The reader also strips the three-byte byte order mark, if present.
    missing_newline = (col("file_size") - F.sum("n_bytes").over(file_window)).isin(
        -1, 2
    )
    is_last_block = col("block") == F.max("block").over(file_window)
    record_count = expr("starts[quoted[0]]")
    return _with_quote_state(summaries_df, ordered_window).select(
        *_BLOCK_KEY,
        "file_name",
        expr("quoted[0] AS entry"),
        (F.sum(record_count).over(ordered_window) - record_count).alias("earlier"),
        when(missing_newline & is_last_block, col("last_line")).alias("unended"),
        (expr("max_by(ends[quoted[0]], block)").over(file_window) == 0).alias(
            "is_closed"
        ),
    )


def _with_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Derive `quoted` from preceding rows' `ends`, which each keep, toggle or reset the state."""
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("flips", expr("count_if(ends[0] > ends[1])").over(preceding))
    last_reset = last(expr("IF(ends[0] = ends[1], ends[0] + flips, NULL)"), True).over(
        preceding
    )

    def resolve_state(initial_state: int) -> Column:
        return ((coalesce(last_reset, lit(initial_state)) + col("flips")) % 2).cast(
            "int"
        )

    return df.withColumn("quoted", array(resolve_state(0), resolve_state(1))).drop(
        "flips"
    )
