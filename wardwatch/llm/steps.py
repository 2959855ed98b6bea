"""Execution helpers for operators: Python tasks, materialized results and skew-aware joins."""

import io
import math
import re
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DataType, NumericType, StructType

import wardwatch
from wardwatch.runtime import work_folder
from wardwatch.sources import files

Batches = Iterator[pa.RecordBatch]

# Any group outside the 1,000 largest holds less than 0.1% of the rows.
MAX_SALTED_GROUPS = 1000
ROWS_PER_SALT = 128
BROADCAST_GROUP_BYTES = 32 * 2**20

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@cache
def ship_library(spark: SparkSession) -> None:
    """Distribute this package as a zip file so executors can import it without installing it."""
    package_dir = Path(wardwatch.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path in package_dir.rglob("*.py"):
            archive.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    location = f"{work_folder(spark, 'code')}/wardwatch-{uuid.uuid4().hex}.zip"
    files.create_file(spark, location, buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, location))


def map_batches(
    rows: DataFrame, func: Callable[..., Batches], schema: str, *args
) -> DataFrame:
    """Apply `func(batches, *args)` to the Arrow batches of each partition."""
    ship_library(rows.sparkSession)
    return rows.mapInArrow(lambda batches: func(batches, *args), schema)


def open_task_filesystem(uri: str) -> fs.FileSystem:
    """Create the shared directory `uri` and return a filesystem rooted there for task files."""
    file_system, base_path = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
    file_system.create_dir(base_path)
    return fs.SubTreeFileSystem(base_path, file_system)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def compute_num_tasks(rows: DataFrame, size: Column, size_per_task: int) -> int:
    """Return the number of tasks needed to average at most `size_per_task` of `size` each.

    The result is at least the number of shuffle partitions.
    """
    total_size = rows.agg(F.sum(size)).first()[0] or 0
    return max(get_shuffle_partitions(rows), math.ceil(total_size / size_per_task))


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of a `with` block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def stored(rows: DataFrame, step: str) -> DataFrame:
    """Materialize `rows` as a Parquet table in shared storage, so it survives executor loss.

    Unlike a checkpoint, the table is compressed and supports column pruning. Upstream shuffle
    files are cleaned up immediately.
    """
    return _materialize_at(rows, work_folder(rows.sparkSession, step))


class TempTableStore(ExitStack):
    """Context manager that materializes temporary tables and deletes them on exit."""

    def __init__(self):
        super().__init__()
        self._tables: dict[str, dict[str, DataFrame]] = {}

    def stored(self, rows: DataFrame, step: str) -> DataFrame:
        """Materialize `rows` like `stored`, in a new directory that is deleted on exit."""
        spark = rows.sparkSession
        location = work_folder(spark, step)
        table = _materialize_at(rows, location)
        path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self.callback(
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete, path, True
        )
        self._tables.setdefault(step, {})[location] = table
        return table

    def all_of(self, step: str) -> DataFrame:
        """Read all tables of a step in one scan. A union would plan and broadcast per table."""
        table, *_ = self._tables[step].values()
        return table.sparkSession.read.schema(table.schema).parquet(*self._tables[step])


def _materialize_at(rows: DataFrame, location: str) -> DataFrame:
    spark = rows.sparkSession
    with setting(spark, _SHUFFLE_CLEANUP, "true"):
        rows.write.parquet(location, compression="zstd")
    return spark.read.schema(rows.schema).parquet(location)


def materialize_with_counts(rows: DataFrame, step: str, *conditions: Column) -> tuple:
    """Materialize `rows` and return the table, its row count and a match count per condition."""
    observation = Observation()
    count_exprs = [count_if(condition) for condition in (lit(True), *conditions)]
    metric_names = [f"count_{i}" for i in range(len(count_exprs))]
    table = stored(
        rows.observe(observation, *map(Column.alias, count_exprs, metric_names)), step
    )
    return table, *(observation.get[name] for name in metric_names)


def join_groups(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    size: str,
    spread_by: Sequence[str],
    most_bytes: float = math.inf,
) -> DataFrame:
    """Inner join `rows` with `groups`, using a broadcast join or a salted join.

    `groups` is a materialized table with one row per join key and that key's row count in column
    `size`. If its estimated size is within both `BROADCAST_GROUP_BYTES` and `most_bytes`, it is
    broadcast to avoid shuffling `rows`. Otherwise the join falls back to `join_salted`.
    """
    estimated_bytes = (
        groups.agg(F.sum(_uncompressed_size(struct("*"), groups.schema))).first()[0]
        or 0
    )
    if estimated_bytes <= min(BROADCAST_GROUP_BYTES, most_bytes):
        return rows.join(broadcast(groups), list(keys))
    return join_salted(rows, groups, keys, size, spread_by)


def _uncompressed_size(value: Column, kind: DataType) -> Column:
    """Estimate the uncompressed bytes of a number, boolean, string, binary or struct of these."""
    slot_bytes = lit(8).cast("long")
    if isinstance(kind, StructType):
        return sum(
            (_uncompressed_size(value[field.name], field.dataType) for field in kind),
            slot_bytes,
        )
    if isinstance(kind, NumericType | BooleanType):
        return slot_bytes
    return slot_bytes + coalesce(octet_length(value), lit(0))


def join_salted(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    size: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Compute `join_groups` as a shuffle join, for `groups` tables as large as the corpus.

    The largest groups are salted to reduce skew: their rows are distributed across tasks by the
    hash of `spread_by`.
    """
    num_salts = salt_count(groups, keys, size)
    salted_rows = rows.withColumn("_salt", pmod(xxhash64(*spread_by), num_salts))
    salted_groups = groups.withColumn("_salt", sequence(lit(0), num_salts - 1))
    salted_groups = salted_groups.withColumn("_salt", explode("_salt"))
    return salted_rows.join(salted_groups, [*keys, "_salt"]).drop("_salt")


def salt_count(groups: DataFrame, keys: Sequence[str], size: str) -> Column:
    """Return a column with the number of salts per key: 1, except for the largest `groups`."""
    hash_expr = f"xxhash64({', '.join(keys)})"
    skewed_df = groups.filter(col(size) > ROWS_PER_SALT).selectExpr(size, hash_expr)
    max_salts = 4 * get_shuffle_partitions(groups)
    salts_by_hash = {
        f"{key_hash}L": min(math.ceil(row_count / ROWS_PER_SALT), max_salts)
        for row_count, key_hash in skewed_df.orderBy(desc(size)).take(MAX_SALTED_GROUPS)
    } or {"0L": 1}
    map_entries = ", ".join(
        f"{key_hash}, {num_salts}L" for key_hash, num_salts in salts_by_hash.items()
    )
    return expr(
        f"IF({hash_expr} IN ({', '.join(salts_by_hash)}), map({map_entries})[{hash_expr}], 1L)"
    )
