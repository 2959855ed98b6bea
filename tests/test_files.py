"""Tests for CSV file auditing and import against a character-by-character reference parser."""

import math
import re
from itertools import product, zip_longest
from random import Random

import pytest

from tests import by_hand
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    make_input_df,
    read_input,
    records,
    write_inputs,
)
from wardwatch.datasets import audit, imports
from wardwatch.datasets.csv_tables import SPOT_CHECK_HEADERS, read_csv_table
from wardwatch.plans import datasets
from wardwatch.sources.inputs import read_table

MISSING = {None, "", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None"}
NUMBER = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"


@pytest.fixture(scope="module", params=["awkward_dir", "study_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def delivered(data_dir) -> list[dict]:
    """Return the CSV files, each with `columns` as (header, *cells) tuples, or None if unreadable."""
    return [
        file
        | {
            "columns": list(zip_longest(*by_hand.parse_csv(file["content"]) or []))
            or None
        }
        for file in read_input(data_dir, "dataset_files")
        if file["file_name"].endswith(".csv")
    ]


def parse_with_spark(spark, contents) -> list:
    rows = (
        {"file_id": n, "file_name": "x.csv", "content": c}
        for n, c in enumerate(contents)
    )
    parsed = records(
        audit.parse_files(make_input_df(spark, "dataset_files", rows)).orderBy(
            "file_id"
        )
    )
    return [
        [row["header"], *row["records"]] if row["readable"] else None for row in parsed
    ]


def test_parser_matches_reference_on_all_short_inputs(spark):
    suffixes = (
        "".join(chars) for size in range(6) for chars in product('a,"\r\n', repeat=size)
    )
    contents = [
        prefix + suffix for suffix in suffixes for prefix in ("", "\ufeff", "x,y,z\n")
    ]
    for content, rows in zip(contents, parse_with_spark(spark, contents), strict=True):
        assert rows == by_hand.parse_csv(content), repr(content)


def test_large_files_and_cells_are_not_truncated(spark):
    content = "a,b\n" + "1,2\n" * 100_000 + '3,"' + 'x""\n' * 200_000 + '"'
    (rows,) = parse_with_spark(spark, [content])
    assert (len(rows), rows[-1]) == (100_002, ["3", 'x"\n' * 200_000])


@pytest.fixture
def small_blocks(spark):
    """Limit input splits to 200 bytes and whole-file reads to 1,000 bytes."""
    limits = {"files.maxPartitionBytes": 200, "sources.binaryFile.maxLength": 1000}
    limits["files.openCostInBytes"] = 0
    for name, limit in limits.items():
        spark.conf.set(f"spark.sql.{name}", limit)
    yield
    for name in limits:
        spark.conf.unset(f"spark.sql.{name}")


def test_csv_read_across_splits_matches_reference(spark, tmp_path, small_blocks):
    # The files are synthetic, and many are intentionally malformed.
    rng, header = Random(1), "pulse,spo2,status"
    cells = (
        "72",
        "",
        'a"b',
        '"x\r\n\n,""y"""',
        '"' + "1,2\n" * 120 + '"',
        '",\n"',
        "\ufeffé",
    )
    lines = (
        ",".join(rng.choices(cells, k=3)) + rng.choice(("\n", "\r\n\n"))
        for _ in range(60)
    )
    contents = {"large + 100%.csv": f"{header}\n{''.join(lines)}"}
    for file_index in range(300):
        prefix = rng.choice(("", "\ufeff", "\r\n"))
        body_chars = rng.choices('a,"\r\n', k=file_index % 9)
        contents[f"{file_index}.csv"] = f"{prefix}{header}\n{''.join(body_chars)}"
    expected = []
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
        rows = enumerate((by_hand.parse_csv(content) or [])[1:], start=1)
        expected += [
            (name, record_no, *[*row, None, None][:3]) for record_no, row in rows
        ]
    df = read_csv_table(spark, str(tmp_path), "spot_checks").orderBy("row_id")
    actual = df.select("file_name", "record_no", *header.split(",")).collect()
    assert sorted(map(tuple, actual), key=lambda row: row[0]) == sorted(expected)


def test_audit_and_summary_match_reference(spark, data_dir, delivered):
    expected = [
        {
            **{name: row[name] for name in ("file_id", "dataset", "file_name")},
            "status": audit.CATALOGUE.get(row["dataset"], "UNKNOWN"),
            "readable": (columns := row["columns"]) is not None,
            "row_count": columns and len(columns[0]) - 1,
            "column_count": columns and len(columns),
            "column_names": columns and [column[0] for column in columns],
            "missing_cells": columns
            and sum(c in MISSING for _, *cells in columns for c in cells),
        }
        for row in delivered
    ]
    assert_same_rows(records(datasets.audit_datasets(spark, data_dir)), expected)
    for summary in records(datasets.dataset_audit_summary(spark, data_dir)):
        status_rows = [row for row in expected if row["status"] == summary["status"]]
        assert summary == {
            "status": summary["status"],
            "file_count": len(status_rows),
            "unreadable_count": sum(not row["readable"] for row in status_rows),
            "row_count": sum(row["row_count"] or 0 for row in status_rows),
            "missing_cells": sum(row["missing_cells"] or 0 for row in status_rows),
            "dataset_count": len({row["dataset"] for row in status_rows} - {None}),
        }


def infer_column_type(cells: list[str | None]) -> str:
    non_missing = [cell for cell in cells if cell not in MISSING]
    if not cells or not all(
        re.fullmatch(NUMBER, c) and math.isfinite(float(c)) for c in non_missing
    ):
        return "text"
    return (
        "integer"
        if non_missing == cells and not re.search("[.eE]", "".join(cells))
        else "float"
    )


def test_column_profile(spark, data_dir, delivered):
    expected = [
        {
            "file_id": row["file_id"],
            "column_no": column_no,
            "column_name": name,
            "missing_count": (missing_count := sum(cell in MISSING for cell in cells)),
            "missing_percent": 100 * missing_count / len(cells) if cells else None,
            "kind": infer_column_type(cells),
        }
        for row in delivered
        for column_no, (name, *cells) in enumerate(row["columns"] or [], start=1)
    ]
    assert_same_rows(
        records(datasets.dataset_column_profile(spark, data_dir)), expected
    )


def named_columns(dataset: str, columns: list[tuple]) -> dict[str, list]:
    cells_by_header = {header: cells for header, *cells in reversed(columns)}
    if dataset != "spot_checks":
        names = (
            (re.sub("[^a-z0-9]+", "_", h.lower()).strip("_"), h) for h, *_ in columns
        )
    else:
        names = (
            (name, h) for name, aliases in SPOT_CHECK_HEADERS.items() for h in aliases
        )
    return {
        name: cells_by_header[header]
        for name, header in reversed([*names])
        if header in cells_by_header
    }


@pytest.mark.parametrize(
    ("query", "sources"),
    [
        (datasets.import_dataset_files, imports.LAYOUTS),
        (datasets.import_spot_check_files, ["spot_checks"]),
    ],
)
def test_imported_records_match_reference_sql(
    spark, tmp_path, data_dir, delivered, query, sources
):
    rows_by_source = {source: [] for source in sources}
    expected = []
    for file in (
        row for row in delivered if row["columns"] and row["dataset"] in sources
    ):
        columns = named_columns(file["dataset"], file["columns"])
        for index in range(len(file["columns"][0]) - 1):
            cells = {name: column[index] for name, column in columns.items()}
            rows_by_source[file["dataset"]].append(cells | {"row_id": len(expected)})
            status_field = {
                "original_status": (
                    None if cells.get("status") in MISSING else cells["status"]
                )
            }
            expected.append(
                {"file_id": file["file_id"], "record_no": index + 1, **status_field}
            )
    reference_dir = write_inputs(tmp_path, **rows_by_source)
    for query_name in ("unify_training_sources", "training_status_labels"):
        for row in run_reference_sql(query_name, reference_dir).to_pylist():
            expected[row["row_id"]] |= row
    imported_df = query(spark, data_dir)
    column_names = imported_df.columns
    assert_same_rows(
        records(imported_df),
        [{name: row[name] for name in column_names} for row in expected],
    )


def test_import_is_idempotent(spark, tmp_path, awkward_dir, caplog):
    files_df = read_table(spark, awkward_dir, "dataset_files")
    first_run, second_run = (
        records(imports.import_files(files_df, str(tmp_path))) for _ in range(2)
    )
    assert_same_rows(second_run, first_run)
    assert "unreadable" in caplog.text
