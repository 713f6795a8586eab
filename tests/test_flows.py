"""One-pass flow aggregates agree with the single series they replace."""

from __future__ import annotations

import re

import pytest

from playpulse.operators import combined, economy, gameplay
from playpulse.sources.schemas import SCHEMAS
from playpulse.sources.tables import GameTables

from tests.conftest import DATA_FOLDERS, assert_same_rows, folder, rows_of_spark


def _separate(parts, columns):
    return combined.merge_series(parts, columns).select("period", *columns)


@pytest.mark.parametrize("name", DATA_FOLDERS)
def test_boost_flows_match_the_single_series(spark, data_root, name):
    t = GameTables(spark, folder(data_root, name))
    cols = ["boosts_received", "boosts_used"]
    by_currency = _separate(
        [
            economy.boosts_by_currency_unordered(t.currency_stream, None, economy.BOOST_IN, cols[0]),
            economy.boosts_by_currency_unordered(t.currency_stream, None, economy.BOOST_OUT, cols[1]),
        ],
        cols,
    )
    assert_same_rows(
        rows_of_spark(economy.boost_flows_by_currency_unordered(t.currency_stream).select("period", *cols)),
        rows_of_spark(by_currency),
    )
    by_item = _separate(
        [
            economy.boosts_by_item_unordered(t.currency_stream, None, economy.BOOST_IN, cols[0]),
            economy.boosts_by_item_unordered(t.currency_stream, None, economy.BOOST_OUT, cols[1]),
        ],
        cols,
    )
    assert_same_rows(
        rows_of_spark(economy.boost_flows_by_item_unordered(t.currency_stream).select("period", *cols)),
        rows_of_spark(by_item),
    )


@pytest.mark.parametrize("name", DATA_FOLDERS)
def test_coin_flows_match_the_single_series(spark, data_root, name):
    t = GameTables(spark, folder(data_root, name))
    cols = ["coins_earned", "coins_spent"]
    separate = _separate(
        [economy.coins_earned_unordered(t.raw_events), economy.coins_spent_unordered(t.raw_events)], cols
    )
    assert_same_rows(
        rows_of_spark(economy.coin_flows_unordered(t.raw_events).select("period", *cols)),
        rows_of_spark(separate),
    )


def test_series_groups_keep_column_order_and_share_frames(spark):
    a = spark.range(1).selectExpr("id AS period", "1 AS x", "2 AS y")
    b = spark.range(1).selectExpr("id AS period", "3 AS z")
    groups = combined.series_groups({"x": a, "z": b, "y": a}, ["x", "z", "y"])
    assert [cols for cols, _ in groups] == [["x", "y"], ["z"]]
    assert groups[0][1] is a and groups[1][1] is b


@pytest.mark.parametrize("name", DATA_FOLDERS)
def test_gameplay_means_match_the_single_series(spark, data_root, name):
    t = GameTables(spark, folder(data_root, name))
    cols = ["avg_speed", "attempts_avg"]
    for names in (gameplay.COMPLETIONS_A, gameplay.COMPLETIONS_B):
        separate = _separate(
            [gameplay.avg_speed_unordered(t.attempts, None, names), gameplay.avg_attempts_unordered(t.attempts, None)],
            cols,
        )
        shared = gameplay.gameplay_daily_unordered(t.attempts, None, names).select("period", *cols)
        assert_same_rows(rows_of_spark(shared), rows_of_spark(separate))


def _scans_in_final_plan(df) -> dict[str, int]:
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    final = text.split("== Initial Plan ==")[0]
    return {name: len(re.findall(r"FileScan parquet[^\n]*/%s\.parquet" % name, final)) for name in SCHEMAS}


def test_daily_reports_scan_each_table_about_once(spark, data_root):
    t = GameTables(spark, folder(data_root, "sf0.01"))
    a = _scans_in_final_plan(
        combined.kpi_daily_report_a(t.player_snapshots, t.payments, t.attempts, t.currency_stream, t.cash_earned, t.cash_spent)
    )
    assert {k: v for k, v in a.items() if v} == {
        "player_snapshots": 1, "payments": 1, "attempts": 1, "currency_stream": 1, "cash_earned": 1, "cash_spent": 1,
    }
    b = _scans_in_final_plan(combined.kpi_daily_report_b(t.player_days, t.payments, t.attempts, t.currency_stream, t.raw_events))
    # player_days feeds dau, and the rolling count reads its rows and its report days.
    assert {k: v for k, v in b.items() if v} == {
        "player_days": 3, "payments": 1, "attempts": 1, "currency_stream": 1, "raw_events": 1,
    }
