"""Merge-on-read output tables that add upserts and atomic writes to plain Parquet.

Each write creates a new directory (a load), which becomes visible once committed to a manifest.
A failed write therefore leaves the table unchanged, and the cost of an upsert scales with the rows
written rather than the table size. Files are never overwritten or deleted.
"""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, trunc
from pyspark.sql.types import BooleanType, DateType, LongType, StructField, StructType

from wardwatch.functions.times import ALL_TIME, Span, utc_date
from wardwatch.operators.ranking import top_row_per_key
from wardwatch.sources.files import CommitLog

# Number of loads with the same write count that `tidy` compacts into one.
LOADS_PER_MERGE = 32

_METADATA_FIELDS = [
    StructField("_version", LongType()),
    StructField("_withdrawn", BooleanType()),
]
_EMPTY_MANIFEST = {"schema": {"fields": []}, "loads": []}


class _Load(NamedTuple):
    folder: str
    span: Span = ALL_TIME
    # Whether this load's keys may also appear in earlier loads.
    revises: bool = False
    writes: int = 1


class _Manifest(NamedTuple):
    version: int
    schema: StructType
    loads: list[_Load]


class Table:
    """A single-writer table with at most one row per `key`.

    An upserted row replaces the existing row, unless `newest_by` is set and the existing row ranks
    higher on those columns. If each key maps to a fixed time, a write can declare the time range
    of its keys as `span`; loads with disjoint spans are never compared. If `dated_by` names a
    timestamp column in the key, each load is partitioned by that column's UTC month. An existing
    table can be opened by path alone.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        newest_by: Sequence[str] = (),
        dated_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self._manifests = CommitLog(spark, f"{path}/_manifests")
        self.key = list(key)
        self.newest_by = list(newest_by)
        self.dated_by = dated_by
        if not key:
            self._manifest()

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._manifests.latest_number() > 0

    def read(self, span: Span = ALL_TIME) -> DataFrame:
        """Read the current snapshot, pruning loads outside `span`.

        If `dated_by` is set, individual rows are also filtered to `span`.
        """
        version, schema, loads = self._manifest()
        if not version:
            raise FileNotFoundError(f"There is no table at {self.path}")
        df = self._resolved(
            [load for load in loads if load.span.overlaps(span)], schema, span
        )
        return df.filter("NOT _withdrawn").drop("_version", "_withdrawn")

    def replace(self, df: DataFrame, span: Span = ALL_TIME) -> "Table":
        """Replace the table's contents with `df`."""
        version = self._manifest().version
        load = _Load(self._write(_with_metadata_columns(df, version)), span)
        return self._commit(version, df.schema, [load])

    def append(self, df: DataFrame, span: Span = ALL_TIME) -> "Table":
        """Append rows whose keys are known to be new."""
        version, schema, loads = self._manifest(df.schema)
        load = _Load(self._write(_with_metadata_columns(df, version)), span)
        return self._commit(version, schema, [*loads, load])

    def upsert(
        self, df: DataFrame, span: Span = ALL_TIME, withdrawn: DataFrame | None = None
    ) -> "Table":
        """Upsert `df` (one row per key) and write tombstones for the keys in `withdrawn`."""
        version, schema, loads = self._manifest(df.schema)
        df = _with_metadata_columns(df, version)
        if withdrawn is not None:
            tombstones_df = _with_metadata_columns(
                withdrawn.select(self.key), version, withdrawn=True
            )
            df = df.unionByName(tombstones_df, allowMissingColumns=True)
        load = _Load(self._write(df), span, self._can_share_keys(loads, span))
        return self._commit(version, schema, [*loads, load])

    def add_columns(self, columns: StructType) -> "Table":
        """Add any missing `columns` to the schema. They are null in existing rows."""
        new_manifest = self._manifest(columns)
        return self if new_manifest == self._manifest() else self._commit(*new_manifest)

    def compact(self) -> "Table":
        """Compact all loads into one so reads do not need to resolve row versions."""
        version, schema, loads = self._manifest()
        if len(loads) > 1:
            self._commit(version, schema, [self._merged(loads, [], schema)])
        return self

    def tidy(self) -> "Table":
        """Run tiered compaction on the newest loads once enough have the same write count.

        Long-running streaming jobs accumulate many such loads.
        """
        version, schema, loads = self._manifest()
        earlier = loads[:-LOADS_PER_MERGE]
        recent = loads[-LOADS_PER_MERGE:]
        if len(recent) == LOADS_PER_MERGE and recent[0].writes == recent[-1].writes:
            self._commit(
                version, schema, [*earlier, self._merged(recent, earlier, schema)]
            ).tidy()
        return self

    def folders(self) -> list[str]:
        """Return the active load directories. Any other load under the table path may be purged."""
        return [f"{self.path}/{load.folder}" for load in self._manifest().loads]

    def _can_share_keys(self, loads: list[_Load], span: Span) -> bool:
        return any(self.newest_by or load.span.overlaps(span) for load in loads)

    def _merged(
        self, loads: list[_Load], earlier: list[_Load], schema: StructType
    ) -> _Load:
        _, spans, update_flags, write_counts = zip(*loads, strict=True)
        span = Span(
            min(span.since for span in spans), max(span.until for span in spans)
        )
        has_updates = any(update_flags) and self._can_share_keys(earlier, span)
        return _Load(
            self._write(self._resolved(loads, schema)),
            span,
            has_updates,
            sum(write_counts),
        )

    def _resolved(
        self, loads: list[_Load], schema: StructType, span: Span = ALL_TIME
    ) -> DataFrame:
        df = self._scan(loads, schema, span)
        update_loads = [load for load in loads if load.revises]
        if not update_loads:
            return df
        if self.newest_by:
            return top_row_per_key(df, self.key, [*self.newest_by, "_version"])
        updates_df = self._scan(update_loads, schema, span)
        max_versions_df = updates_df.groupBy(self.key).agg(
            F.max("_version").alias("no")
        )
        key_condition = " AND ".join(
            f"stored.{name} = last.{name}" for name in self.key
        )
        is_superseded = expr(f"{key_condition} AND stored._version < last.no")
        return df.alias("stored").join(
            max_versions_df.alias("last"), is_superseded, "left_anti"
        )

    def _scan(self, loads: list[_Load], schema: StructType, span: Span) -> DataFrame:
        load_paths = [f"{self.path}/{load.folder}" for load in loads]
        schema = StructType(schema.fields + _METADATA_FIELDS)
        if not self.dated_by:
            return self.spark.read.schema(schema).parquet(*load_paths)
        reader = self.spark.read.schema(schema.add("_month", DateType()))
        first_month, last_month = (
            _month(f"timestamp_micros({bound})")
            for bound in (span.since, span.until - 1)
        )
        in_range = col("_month").between(first_month, last_month) & span.holds(
            self.dated_by
        )
        df = reader.option("basePath", self.path).parquet(*load_paths)
        return df.filter(in_range).drop("_load", "_month")

    def _write(self, df: DataFrame) -> str:
        load_dir = f"load-{uuid.uuid4().hex}"
        partition_columns = []
        if self.dated_by:
            load_dir = f"_load={load_dir}"
            partition_columns = ["_month"]
            df = df.withColumn("_month", _month(self.dated_by)).hint(
                "rebalance", "_month"
            )
        # Sorting files by key lets key lookups skip most row groups.
        sorted_df = (
            df.sortWithinPartitions(*partition_columns, *self.key) if self.key else df
        )
        sorted_df.write.parquet(
            f"{self.path}/{load_dir}", partitionBy=partition_columns
        )
        return load_dir

    def _manifest(self, extra_columns: Sequence[StructField] = ()) -> _Manifest:
        version = self._manifests.latest_number()
        manifest = self._manifests.get(version) if version else _EMPTY_MANIFEST
        if version:
            # Use the committed properties, even if another job created the table after we opened it.
            self.key, self.newest_by = manifest["key"], manifest["newest_by"]
            self.dated_by = manifest.get("dated_by")
        schema = _merge_schema(StructType.fromJson(manifest["schema"]), extra_columns)
        loads = [
            _Load(**load | {"span": Span(*load["span"])}) for load in manifest["loads"]
        ]
        return _Manifest(version, schema, loads)

    def _commit(self, version: int, schema: StructType, loads: list[_Load]) -> "Table":
        """Commit manifest `version + 1`, failing if another job has already committed it."""
        properties = {
            "key": self.key,
            "newest_by": self.newest_by,
            "dated_by": self.dated_by,
        }
        snapshot = {
            "schema": schema.jsonValue(),
            "loads": [load._asdict() for load in loads],
        }
        self._manifests.put(version + 1, properties | snapshot)
        return self


def _month(time: str) -> Column:
    return trunc(utc_date(time), "month")


def _with_metadata_columns(
    df: DataFrame, version: int, withdrawn: bool = False
) -> DataFrame:
    return df.selectExpr("*", f"{version}L AS _version", f"{withdrawn} AS _withdrawn")


def _merge_schema(schema: StructType, columns: Sequence[StructField]) -> StructType:
    column_types = {column.name: column.dataType for column in schema}
    for column in columns:
        existing_type = column_types.setdefault(column.name, column.dataType)
        if existing_type.simpleString() != column.dataType.simpleString():
            raise TypeError(
                f"Column {column.name} is stored as {existing_type.simpleString()}"
            )
    return StructType(
        [StructField(name, dtype) for name, dtype in column_types.items()]
    )
