"""Tests for table storage and the commit log."""

import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from tests.support import at
from wardwatch.functions.times import Span, to_epoch_micros
from wardwatch.runtime import create_literal_df
from wardwatch.sources import table as table_module
from wardwatch.sources.files import CommitLog
from wardwatch.sources.table import Table


@pytest.fixture
def rows(spark):
    return lambda **values: create_literal_df(
        spark, values.items(), "key string, value int"
    ).coalesce(1)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path), ["key"])


def content(table: Table, *span) -> list[tuple]:
    return sorted(map(tuple, table.read(*span).collect()))


def test_first_write_creates_table_even_when_empty(table, rows):
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.upsert(rows()).exists()
    assert table.read().columns == ["key", "value"]


def test_upsert_updates_deletes_and_reinserts_rows(table, rows):
    table.upsert(rows(a=1, b=1, c=1)).upsert(rows(b=2, d=2), withdrawn=rows(c=0))
    assert content(table) == [("a", 1), ("b", 2), ("d", 2)]
    table.upsert(rows(c=3))
    assert content(table.compact()) == [("a", 1), ("b", 2), ("c", 3), ("d", 2)]
    assert content(table.replace(rows(e=4))) == [("e", 4)]


def test_upsert_does_not_overwrite_newer_rows(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), ["key"], newest_by=["value"])
    table.upsert(rows(a=5, b=5), Span(0, 1)).upsert(rows(a=4, b=6), Span(1, 2))
    assert (
        content(table) == content(Table(spark, str(tmp_path))) == [("a", 5), ("b", 6)]
    )


def test_failed_write_leaves_table_unchanged(table, rows):
    table.upsert(rows(a=1))
    with pytest.raises(PySparkException):
        table.replace(
            rows(a=2).selectExpr("key", "int(raise_error('disk full')) AS value")
        )
    assert content(table) == [("a", 1)]


def test_disjoint_spans_are_read_without_join(table, rows, capsys):
    table.upsert(rows(a=1), Span(0, 10)).upsert(
        rows(b=1), Span(10, 20)
    ).read().explain()
    assert "Join" not in capsys.readouterr().out
    assert content(table, Span(10, 11)) == [("b", 1)]
    assert content(table.upsert(rows(b=2), Span(10, 20))) == [("a", 1), ("b", 2)]


def test_small_writes_are_compacted(table, rows, monkeypatch):
    monkeypatch.setattr(table_module, "LOADS_PER_MERGE", 2)
    for value, key in enumerate("abcabd"):
        table.upsert(
            rows(**{key: value}), withdrawn=rows(c=0) if key == "d" else None
        ).tidy()
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2
    assert content(table) == [("a", 3), ("b", 4), ("d", 5)]


def test_span_read_prunes_month_partitions(spark, tmp_path, capsys):
    def make_dated_df(**day_offsets):
        values = [(key, at(86_400 * day)) for key, day in day_offsets.items()]
        return create_literal_df(spark, values, "key string, time timestamp")

    table = Table(spark, str(tmp_path), ["key", "time"], dated_by="time")
    table.upsert(make_dated_df()).upsert(
        make_dated_df(a=-1, b=0, c=2, d=40), withdrawn=make_dated_df(e=3)
    )
    assert [key for key, _ in content(table)] == ["a", "b", "c", "d"]
    for path in tmp_path.glob("*/_month=2025-02-01/*.parquet"):
        path.write_bytes(b"made-up damage, which a pruned read never sees")
    recent_df = Table(spark, str(tmp_path)).read(Span(to_epoch_micros(at(1))))
    assert sorted(row.key for row in recent_df.collect()) == ["c", "d"]
    recent_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*_month#\d+ >= 2025-03-01", capsys.readouterr().out
    )


def test_schema_evolution_adds_columns_but_rejects_type_changes(table, rows):
    note_schema = StructType.fromDDL("note string, value int")
    table.append(rows(a=1)).add_columns(note_schema).add_columns(note_schema)
    table.append(rows(b=2).selectExpr("'new' AS note", "*"))
    assert content(table) == [("a", 1, None), ("b", 2, "new")]
    with pytest.raises(TypeError, match="value is stored as int"):
        table.add_columns(StructType.fromDDL("value string"))


def test_commit_log_detects_write_conflict(spark, tmp_path):
    for version in range(1, 12):
        CommitLog(spark, str(tmp_path)).add({"number": version})
    commit_log = CommitLog(spark, str(tmp_path))
    assert commit_log.latest() == {"number": 11}
    with pytest.raises(FileExistsError):
        commit_log.put(11, {})
