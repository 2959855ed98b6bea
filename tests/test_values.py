"""Tests for parsing and formatting numbers, labels and timestamps."""

from datetime import UTC, date, datetime

from tests.support import evaluate_expression
from wardwatch.functions import times, values


def test_parse_number_accepts_only_finite_ascii_decimals(spark):
    valid = {
        " 72 ": 72.0,
        "+.5": 0.5,
        "-7.": -7.0,
        "1E2": 100.0,
        "007": 7.0,
        "1e308": 1e308,
    }
    invalid = [
        "",
        ".",
        "98.6F",
        "7d",
        "36,8",
        "inf",
        "NaN",
        "1e999",
        "0x1p3",
        "７２",
        "\t7",
        "7\n",
        None,
    ]
    actual = evaluate_expression(
        spark, values.parse_number("cell"), "cell string", zip([*valid, *invalid])
    )
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_format_decimal_uses_shortest_plain_notation(spark):
    expected = {
        97.0: "97.0",
        96.125: "96.125",
        0.0005: "0.0005",
        2e7: "20000000.0",
        None: "N/A",
    }
    actual = evaluate_expression(
        spark, values.format_decimal("value"), "value double", zip(expected)
    )
    assert actual == list(expected.values())


def test_normalize_label_only_trims_and_uppercases(spark):
    labels = {
        " élevé ": "ÉLEVÉ",
        "very  high": "VERY  HIGH",
        "straße": "STRASSE",
        "  ": "",
    }
    actual = evaluate_expression(
        spark, values.normalize_label("label"), "label string", zip(labels)
    )
    assert actual == list(labels.values())


def test_timestamps_are_formatted_in_utc_and_truncated_to_seconds(spark):
    timestamps = [
        (datetime(year, 12, 31, 23, 59, 59, 999_999, UTC),) for year in (1969, 2025)
    ]
    formatted = evaluate_expression(
        spark, times.format_utc("time"), "time timestamp", timestamps
    )
    dates = evaluate_expression(
        spark, times.utc_date("time"), "time timestamp", timestamps
    )
    assert formatted == ["1969-12-31 23:59:59", "2025-12-31 23:59:59"]
    assert dates == [date(1969, 12, 31), date(2025, 12, 31)]


def test_span_includes_start_and_excludes_end(spark):
    timestamps = [(datetime.fromtimestamp(second, UTC),) for second in range(4)]
    span = times.Span(times.SECOND, 3 * times.SECOND)
    actual = evaluate_expression(
        spark, span.holds("time"), "time timestamp", timestamps
    )
    assert actual == [False, True, True, False]
    assert not span.overlaps(times.Span(since=span.until))
    assert span.overlaps(times.ALL_TIME)
