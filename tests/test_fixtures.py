"""Known answers on the hand-made tables, including the edge rows each rule is about."""

from __future__ import annotations

import datetime as dt

import pytest

from playpulse.operators import combined, economy, gameplay, monetization
from tests import fixtures as fx

R = fx.RANGE


def D(s: str) -> dt.date:
    return dt.date.fromisoformat("2023-" + s)


@pytest.fixture(scope="module")
def t(spark):
    return fx.tables(spark)


@pytest.fixture(scope="module")
def empty(spark):
    return fx.empty_tables(spark)


def series(df):
    return {r[0]: r[1] for r in df.collect()}


def test_daily_arpu_is_null_without_payments_and_rounds_ties_up(t):
    assert series(monetization.arpu_daily_snapshot(t["player_snapshots"], t["payments"], R)) == {
        D("05-01"): 5.27,
        D("05-02"): None,
        D("05-03"): 0.08,
    }
    assert series(monetization.arpu_daily_activity(t["player_days"], t["payments"], R)) == {
        D("05-01"): 3.51,
        D("05-02"): None,
        D("05-03"): 0.06,
    }


def test_daily_arppu(t):
    assert series(monetization.arppu_daily(t["payments"], R)) == {D("05-01"): 5.27, D("05-03"): 0.17}


def test_gameplay(t):
    a = t["attempts"]
    assert series(gameplay.avg_speed(a, R, gameplay.COMPLETIONS_A)) == {D("04-30"): 1.0, D("05-01"): 1.0}
    assert series(gameplay.avg_speed(a, R, gameplay.COMPLETIONS_B)) == {D("05-01"): 1.5}
    assert series(gameplay.avg_attempts(a, R)) == {D("04-30"): 1.0, D("05-01"): 2.33}


def test_boosters(t):
    c = t["currency_stream"]
    assert series(economy.boosts_received_by_currency(c, R)) == {D("05-01"): 1806}
    assert series(economy.boosts_received_by_item(c, R)) == {D("05-01"): 6}
    assert series(economy.boosts_used_by_currency(c, R)) == {D("05-02"): 63, D("05-03"): None}
    assert series(economy.boosts_used_by_item(c, R)) == {D("05-02"): 3, D("05-03"): None}


def test_cash(t):
    assert series(economy.cash_earned_daily(t["cash_earned"], R)) == {D("05-01"): 150, D("05-03"): None}
    assert series(economy.cash_spent_daily(t["cash_spent"], R)) == {D("05-01"): 30, D("05-03"): 0}


def test_coins_read_the_payload_as_text(t):
    r = t["raw_events"]
    assert series(economy.coins_earned_daily(r, R)) == {D("05-01"): 123}
    assert series(economy.coins_spent_daily(r, R)) == {D("05-01"): 32, D("05-02"): None, D("05-03"): 7}


def test_coin_flow_groups_by_payload_currency(t):
    got = {(r.period, r.currency): (r.events, r.cost_sum) for r in economy.coins_flow_by_currency(t["raw_events"], R).collect()}
    assert got[(D("05-01"), None)] == (1, 3)
    assert got[(D("05-02"), "Coins")] == (3, None)
    assert got[(D("05-03"), "coins")] == (1, 40)
    quality = {r.period: (r.purchases, r.readable, r.unreadable) for r in economy.payload_cost_quality(t["raw_events"], R).collect()}
    assert quality[D("05-02")] == (3, 0, 3)


def test_report_rows_cover_every_series(t):
    rep = combined.kpi_daily_report_a(
        t["player_snapshots"], t["payments"], t["attempts"], t["currency_stream"], t["cash_earned"], t["cash_spent"], R
    ).collect()
    assert [r.period for r in rep] == [D("04-30"), D("05-01"), D("05-02"), D("05-03")]
    may1 = rep[1]
    assert (may1.dau, may1.mau, may1.arpu, may1.boosts_received, may1.cash_earned) == (2, 3, 5.27, 1806, 150)
    assert rep[0].dau is None and rep[0].avg_speed == 1.0


def test_payments_without_actives_give_null_arpu(t, empty):
    assert monetization.arpu_total_snapshot(empty["player_snapshots"], t["payments"], R).first()["arpu"] is None
