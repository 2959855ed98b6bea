"""Tests for joining rows to group aggregates, above and below the broadcast threshold."""

from collections import Counter

import pytest

from wardwatch.llm import steps

ROWS, CROWD = 3000, 1000


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(ROWS).selectExpr("id", f"if(id < {CROWD}, 0, id) AS key")


@pytest.fixture(scope="module")
def groups(rows):
    counts_df = rows.filter("key % 2 = 0").groupBy("key").count()
    wide_df = counts_df.selectExpr("*", "struct(repeat('é', 500) AS line) AS first")
    return steps.stored(wide_df, "groups")


@pytest.mark.parametrize("bound, is_broadcast", [(1_100_000, True), (1_000_000, False)])
def test_uncompressed_size_selects_join_strategy_without_changing_results(
    rows, groups, monkeypatch, capsys, bound, is_broadcast
):
    monkeypatch.setattr(steps, "BROADCAST_GROUP_BYTES", bound)
    joined_df = steps.join_groups(rows, groups, ["key"], "count", ["id"])
    joined_df.explain()
    assert ("_salt" not in capsys.readouterr().out) == is_broadcast
    assert joined_df.columns == ["key", "id", "count", "first"]
    hot_key_rows = [(0, row_id, CROWD) for row_id in range(CROWD)]
    unique_key_rows = [(row_id, row_id, 1) for row_id in range(CROWD, ROWS, 2)]
    assert Counter(map(tuple, joined_df.drop("first").collect())) == Counter(
        hot_key_rows + unique_key_rows
    )


@pytest.mark.parametrize("join", [steps.join_groups, steps.join_salted])
def test_join_with_no_groups_returns_no_rows(rows, groups, join):
    assert join(rows, groups.filter("key < 0"), ["key"], "count", ["id"]).isEmpty()
