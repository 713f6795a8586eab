"""Every metric and job as a function of (spark, folder): read the tables, run, return.

These are the entry points a scheduler or notebook calls. Each reads the
telemetry tables of `base` with their declared schemas, runs one metric with
its defaults (range 2023-05-01 .. 2023-05-31, revenue share 0.66, 30-day
window) unless told otherwise, and returns a DataFrame. Jobs whose work is to
write (ingest, builders, merges, reports, streams) write to a fresh folder
under the session's checkpoint folder, or to `out` when given, and return
what they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.functions.payload import COIN_CURRENCIES
from playpulse.functions.time import DateRange, as_range
from playpulse.operators import approx, asof, combined, economy, gameplay, journeys, levels, lifecycle, monetization, quality, sessions
from playpulse.plans import jobs, storage
from playpulse.sources.tables import GameTables, read_table
from playpulse.streaming import streams


#: The player id of the automated test account.
TEST_ACCOUNT = 90_000_001


def _t(spark: SparkSession, base: str) -> GameTables:
    return GameTables(spark, base)


def _out(spark: SparkSession, out: str | None, label: str) -> str:
    return out or storage.fresh_dir(spark, label)


# ---------------------------------------------------------------- audience


def new_payers_daily(spark: SparkSession, base: str, rng: DateRange | None = None) -> DataFrame:
    return monetization.new_payers_daily(_t(spark, base).payments, rng)


def payer_spend_tiers(spark: SparkSession, base: str, rng: DateRange | None = None) -> DataFrame:
    return monetization.payer_spend_tiers(_t(spark, base).payments, rng)


def payer_ltv_cohort(spark: SparkSession, base: str, rng: DateRange | None = None) -> DataFrame:
    t = _t(spark, base)
    return monetization.payer_ltv_cohort(t.player_days, t.payments, rng)


def session_length_daily(spark: SparkSession, base: str, rng: DateRange | None = None) -> DataFrame:
    return sessions.session_length_daily(_t(spark, base).raw_events, rng)


def stickiness_daily(spark: SparkSession, base: str, rng: DateRange | None = None) -> DataFrame:
    return combined.stickiness_daily(_t(spark, base).player_days, rng)


def profile_reconciliation_dau(spark: SparkSession, base: str, rng: DateRange | None = None) -> DataFrame:
    t = _t(spark, base)
    return combined.profile_reconciliation_dau(t.player_snapshots, t.player_days, rng)


# ---------------------------------------------------------------- monetization


def arpu_total_snapshot(spark: SparkSession, base: str, rng: DateRange | None = None, share="0.66") -> DataFrame:
    t = _t(spark, base)
    return monetization.arpu_total_snapshot(t.player_snapshots, t.payments, rng, share)


def arpu_total_activity(spark: SparkSession, base: str, rng: DateRange | None = None, share="0.66") -> DataFrame:
    t = _t(spark, base)
    return monetization.arpu_total_activity(t.player_days, t.payments, rng, share)


def arpu_daily_snapshot(spark: SparkSession, base: str, rng: DateRange | None = None, share="0.66") -> DataFrame:
    t = _t(spark, base)
    return monetization.arpu_daily_snapshot(t.player_snapshots, t.payments, rng, share)


def arpu_daily_activity(spark: SparkSession, base: str, rng: DateRange | None = None, share="0.66") -> DataFrame:
    t = _t(spark, base)
    return monetization.arpu_daily_activity(t.player_days, t.payments, rng, share)


def arppu_total(spark: SparkSession, base: str, rng: DateRange | None = None, share="0.66") -> DataFrame:
    return monetization.arppu_total(_t(spark, base).payments, rng, share)


def arppu_daily(spark: SparkSession, base: str, rng: DateRange | None = None, share="0.66") -> DataFrame:
    return monetization.arppu_daily(_t(spark, base).payments, rng, share)


def net_revenue_daily(spark: SparkSession, base: str, rng: DateRange | None = None, share="0.66") -> DataFrame:
    return monetization.net_revenue_daily(_t(spark, base).payments, rng, share)


def payer_conversion_daily(spark: SparkSession, base: str, rng: DateRange | None = None) -> DataFrame:
    t = _t(spark, base)
    return monetization.payer_conversion_daily(t.player_days, t.payments, rng)


def payer_revenue(spark: SparkSession, base: str, rng: DateRange | None = None) -> DataFrame:
    return monetization.payer_revenue(_t(spark, base).payments, rng)


def revenue_by_price_point(spark: SparkSession, base: str, rng: DateRange | None = None) -> DataFrame:
    return monetization.revenue_by_price_point(_t(spark, base).payments, rng)


def spend_quantiles_daily(spark: SparkSession, base: str, rng: DateRange | None = None) -> DataFrame:
    return monetization.spend_quantiles_daily(_t(spark, base).payments, rng)


def top_payers(spark: SparkSession, base: str, rng: DateRange | None = None, k: int = 10) -> DataFrame:
    return monetization.top_payers(_t(spark, base).payments, rng, k)


# ---------------------------------------------------------------- gameplay


def avg_speed_a(spark: SparkSession, base: str, rng: DateRange | None = None, names=gameplay.COMPLETIONS_A) -> DataFrame:
    return gameplay.avg_speed(_t(spark, base).attempts, rng, names)


def avg_speed_b(spark: SparkSession, base: str, rng: DateRange | None = None, names=gameplay.COMPLETIONS_B) -> DataFrame:
    return gameplay.avg_speed(_t(spark, base).attempts, rng, names)


def avg_attempts(spark: SparkSession, base: str, rng: DateRange | None = None) -> DataFrame:
    return gameplay.avg_attempts(_t(spark, base).attempts, rng)


def attempt_counts_by_name(spark: SparkSession, base: str, rng: DateRange | None = None) -> DataFrame:
    return gameplay.attempt_counts_by_name(_t(spark, base).attempts, rng)


def level_progress_chances(spark: SparkSession, base: str, rng: DateRange | None = None) -> DataFrame:
    return levels.level_progress_chances(_t(spark, base).attempts, rng)


def level_funnel(spark: SparkSession, base: str, rng: DateRange | None = None) -> DataFrame:
    return gameplay.level_funnel(_t(spark, base).attempts, rng)


def level_attempts_summary(spark: SparkSession, base: str, rng: DateRange | None = None) -> DataFrame:
    return gameplay.level_attempts_summary(_t(spark, base).attempts, rng)


def level_difficulty_shift(
    spark: SparkSession, base: str, before: DateRange | None = None, after: DateRange | None = None, limit: float = 0.05
) -> DataFrame:
    return levels.level_difficulty_shift(_t(spark, base).attempts, before, after, limit)


def level_skill_ratings(spark: SparkSession, base: str, rng: DateRange | None = None) -> DataFrame:
    storage.scratch_root(spark)
    return levels.level_skill_ratings(_t(spark, base).attempts, rng)


# ---------------------------------------------------------------- economy


def boosts_received_by_currency(spark: SparkSession, base: str, rng: DateRange | None = None) -> DataFrame:
    return economy.boosts_received_by_currency(_t(spark, base).currency_stream, rng)


def boosts_used_by_currency(spark: SparkSession, base: str, rng: DateRange | None = None) -> DataFrame:
    return economy.boosts_used_by_currency(_t(spark, base).currency_stream, rng)


def boosts_received_by_item(spark: SparkSession, base: str, rng: DateRange | None = None) -> DataFrame:
    return economy.boosts_received_by_item(_t(spark, base).currency_stream, rng)


def boosts_used_by_item(spark: SparkSession, base: str, rng: DateRange | None = None) -> DataFrame:
    return economy.boosts_used_by_item(_t(spark, base).currency_stream, rng)


def booster_flow_by_item(spark: SparkSession, base: str, rng: DateRange | None = None) -> DataFrame:
    return economy.booster_flow_by_item(_t(spark, base).currency_stream, rng)


def cash_earned_daily(spark: SparkSession, base: str, rng: DateRange | None = None) -> DataFrame:
    return economy.cash_earned_daily(_t(spark, base).cash_earned, rng)


def cash_spent_daily(spark: SparkSession, base: str, rng: DateRange | None = None) -> DataFrame:
    return economy.cash_spent_daily(_t(spark, base).cash_spent, rng)


def coins_earned_daily(spark: SparkSession, base: str, rng: DateRange | None = None) -> DataFrame:
    return economy.coins_earned_daily(_t(spark, base).raw_events, rng)


def coins_spent_daily(
    spark: SparkSession, base: str, rng: DateRange | None = None, currencies=COIN_CURRENCIES
) -> DataFrame:
    return economy.coins_spent_daily(_t(spark, base).raw_events, rng, currencies)


def coins_flow_by_currency(spark: SparkSession, base: str, rng: DateRange | None = None) -> DataFrame:
    return economy.coins_flow_by_currency(_t(spark, base).raw_events, rng)


def payload_cost_quality(spark: SparkSession, base: str, rng: DateRange | None = None) -> DataFrame:
    return economy.payload_cost_quality(_t(spark, base).raw_events, rng)


def economy_net_daily(spark: SparkSession, base: str, rng: DateRange | None = None) -> DataFrame:
    t = _t(spark, base)
    return combined.economy_net_daily(t.currency_stream, t.cash_earned, t.cash_spent, rng)


def boosts_per_level(spark: SparkSession, base: str, rng: DateRange | None = None) -> DataFrame:
    t = _t(spark, base)
    return asof.boosts_per_level(t.currency_stream, t.attempts, rng)


def revenue_by_level(spark: SparkSession, base: str, rng: DateRange | None = None) -> DataFrame:
    t = _t(spark, base)
    return asof.revenue_by_level(t.payments, t.attempts, rng)


def cash_ledger_audit(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return asof.cash_ledger_audit(t.cash_earned, t.cash_spent)


def booster_effect(spark: SparkSession, base: str, rng: DateRange | None = None) -> DataFrame:
    t = _t(spark, base)
    return journeys.booster_effect(t.attempts, t.currency_stream, rng)


# ---------------------------------------------------------------- players


def player_lifetime_curve(spark: SparkSession, base: str, rng: DateRange | None = None, gap: int = 14) -> DataFrame:
    return lifecycle.player_lifetime_curve(_t(spark, base).player_days, rng, gap)


def paths_to_first_purchase(spark: SparkSession, base: str, min_share: str = "0.01") -> DataFrame:
    t = _t(spark, base)
    return journeys.paths_to_first_purchase(t.raw_events, t.payments, min_share)


def player_growth_weekly(spark: SparkSession, base: str, rng: DateRange | None = None) -> DataFrame:
    return lifecycle.player_growth_weekly(_t(spark, base).player_days, rng)


def player_profiles(spark: SparkSession, base: str, out: str | None = None, as_of: str | None = None) -> DataFrame:
    return jobs.player_profiles(spark, base, _out(spark, out, "profiles"), as_of)


def churn_risk_scores(spark: SparkSession, base: str, out: str | None = None, as_of: str | None = None) -> DataFrame:
    return jobs.churn_risk_scores(spark, base, _out(spark, out, "churn-risk"), as_of)


def player_value_forecast(spark: SparkSession, base: str, out: str | None = None, as_of: str | None = None) -> DataFrame:
    return jobs.player_value_forecast(spark, base, _out(spark, out, "player-value"), as_of)


def player_segments(spark: SparkSession, base: str, out: str | None = None, as_of: str | None = None, segments: int = 5) -> DataFrame:
    return jobs.player_segments(spark, base, _out(spark, out, "segments"), as_of, segments)


def player_timelines(spark: SparkSession, base: str, out: str | None = None, players: Collection[int] | None = None) -> DataFrame:
    return jobs.player_timelines(spark, base, _out(spark, out, "timelines"), players)


def booster_suggestions(spark: SparkSession, base: str, out: str | None = None, as_of: str | None = None, top: int = 3) -> DataFrame:
    return jobs.booster_suggestions(spark, base, _out(spark, out, "suggestions"), as_of, top)


def revenue_forecast_daily(spark: SparkSession, base: str, out: str | None = None, as_of: str | None = None) -> DataFrame:
    return jobs.revenue_forecast_daily(spark, base, _out(spark, out, "revenue-forecast"), as_of)


def erase_players(spark: SparkSession, base: str, out: str | None = None, players: Collection[int] = (TEST_ACCOUNT,)) -> DataFrame:
    return jobs.erase_players(spark, base, _out(spark, out, "erased"), players)


# ---------------------------------------------------------------- quality


def late_arrival_summary(spark: SparkSession, base: str, rng: DateRange | None = None) -> DataFrame:
    t = _t(spark, base)
    return quality.late_arrival_summary({name: t.table(name) for name, _ in quality.LATE_TABLES}, rng)


def validate_game_tables(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    return jobs.validate_game_tables(spark, base, _out(spark, out, "validate"))


# ---------------------------------------------------------------- approximate


def mau_rolling_activity_approx(
    spark: SparkSession, base: str, rng: DateRange | None = None, days: int = 30
) -> DataFrame:
    return approx.mau_rolling_activity_approx(_t(spark, base).player_days, rng, days)


def mau_total_activity_approx(spark: SparkSession, base: str, rng: DateRange | None = None) -> DataFrame:
    return approx.mau_total_activity_approx(_t(spark, base).player_days, rng)


def arppu_daily_approx(spark: SparkSession, base: str, rng: DateRange | None = None) -> DataFrame:
    return approx.arppu_daily_approx(_t(spark, base).payments, rng)


def dau_events_approx(spark: SparkSession, base: str) -> DataFrame:
    return approx.dau_events_approx(_t(spark, base).raw_events)


# ---------------------------------------------------------------- reports


def kpi_daily_report_a(spark: SparkSession, base: str, out: str | None = None, rng: DateRange | None = None) -> DataFrame:
    return jobs.kpi_daily_report(spark, base, _out(spark, out, "report-a"), "a", rng)


def kpi_daily_report_b(spark: SparkSession, base: str, out: str | None = None, rng: DateRange | None = None) -> DataFrame:
    return jobs.kpi_daily_report(spark, base, _out(spark, out, "report-b"), "b", rng)


def kpi_alerts_daily(
    spark: SparkSession, base: str, out: str | None = None, rng: DateRange | None = None, days: int = 28, limit: float = 3
) -> DataFrame:
    return jobs.kpi_alerts_daily(spark, base, _out(spark, out, "alerts"), rng, days, limit)


def kpi_range_summary_a(spark: SparkSession, base: str, out: str | None = None, rng: DateRange | None = None) -> DataFrame:
    return jobs.kpi_range_summary(spark, base, _out(spark, out, "summary-a"), "a", rng)


def kpi_range_summary_b(spark: SparkSession, base: str, out: str | None = None, rng: DateRange | None = None) -> DataFrame:
    return jobs.kpi_range_summary(spark, base, _out(spark, out, "summary-b"), "b", rng)


def kpi_monthly_backfill(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    return jobs.kpi_monthly_backfill(spark, base, _out(spark, out, "monthly"))


# ---------------------------------------------------------------- ingest and builders


def ingest_raw_events(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    out = _out(spark, out, "ingest")
    jobs.ingest_raw_events(spark, base, out)
    return jobs.read_clean_events(spark, out)


def build_player_days(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    out = _out(spark, out, "player-days")
    jobs.build_player_days(spark, base, out)
    return read_table(spark, out, "player_days")


def build_player_snapshots(
    spark: SparkSession, base: str, out: str | None = None, rng: DateRange | None = None
) -> DataFrame:
    out = _out(spark, out, "snapshots")
    jobs.build_player_snapshots(spark, base, out, rng)
    rng = as_range(rng)
    snaps = read_table(spark, out, "player_snapshots")
    return snaps.where(F.col("hour").between(rng.start_s + 86400, rng.end_s + 86400))


def append_player_snapshots(spark: SparkSession, base: str, out: str | None = None, described: str | None = None) -> DataFrame:
    """Copy the latest snapshot to a working folder, append the next one there and return its rows."""
    out = _out(spark, out, "append-snapshot")
    if not jobs.has_copy(spark, out, "player_snapshots"):
        jobs.carry_snapshot(spark, base, out, described)
    n = jobs.append_player_snapshot(spark, out, read_table(spark, base, "player_days"), described)
    return read_table(spark, out, "player_snapshots").where(F.col("hour") == n)


def upsert_player_days(spark: SparkSession, base: str, out: str | None = None, days: list[str] | None = None) -> DataFrame:
    """Adopt player_days as a merge target in a working folder, merge raw events of `days` into it in place."""
    out = _out(spark, out, "upsert")
    if not jobs.has_copy(spark, out, "player_days"):
        jobs.adopt_player_days(spark, base, out)
    batch = jobs.batch_storage_days(read_table(spark, base, "raw_events"), days)
    jobs.upsert_player_days(spark, out, batch)
    return read_table(spark, out, "player_days")


# ---------------------------------------------------------------- streams


def stream_ingest_raw_events(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Run the ingest stream over everything available, then return the stored clean events."""
    out = _out(spark, out, "stream-ingest")
    streams.run_to_end(streams.start_ingest(spark, base, out))
    return streams.read_ingested(spark, out)


def stream_player_days(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    out = _out(spark, out, "stream-player-days")
    streams.run_to_end(streams.start_player_days(spark, base, out))
    return read_table(spark, out, "player_days")


def _aggregate(spark: SparkSession, base: str, out: str | None, job: str) -> DataFrame:
    out = _out(spark, out, f"stream-{job}")
    streams.run_to_end(streams.start_aggregate(spark, job, base, out))
    return streams.read_aggregate(spark, out, job)


def stream_dau_events(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    return _aggregate(spark, base, out, "dau_events")


def stream_coins_daily(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    return _aggregate(spark, base, out, "coins_daily")


def stream_boosts_daily(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    return _aggregate(spark, base, out, "boosts_daily")


def stream_revenue_daily(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    return _aggregate(spark, base, out, "revenue_daily")


def stream_session_length_daily(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Daily session lengths from the summaries that the ingest stream stores beside the clean events."""
    out = _out(spark, out, "stream-sessions")
    streams.run_to_end(streams.start_ingest(spark, base, out, session_summaries=True))
    return streams.read_session_lengths(spark, out)
