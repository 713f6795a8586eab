"""Monetization: net revenue, revenue per active player (ARPU) and per payer (ARPPU).

Revenue is the exact sum of `offer_price` over payments whose storage `day` lies
in the range, times a revenue share (default 0.66) applied after the sum.
Payers are never matched to active players, and a payment with a NULL player
adds revenue but no payer. Ratios are rounded once, half away from zero.
"""

from __future__ import annotations

from collections.abc import Collection
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playpulse.functions.numeric import (
    DEFAULT_SHARE,
    GROSS_TYPE,
    gross_sum,
    net_of,
    net_ratio,
    NET_UNITS_SQL,
    rounded_ratio_sql,
    unrounded_ratio,
)
from playpulse.functions.time import DAY_SECONDS as D, date_of_seconds_sql, DateRange, as_range, date_of_seconds, floor_div
from playpulse.operators import audience


def _series(df: DataFrame) -> DataFrame:
    return df.orderBy(F.asc_nulls_last("period"))


def payments_in_range(payments: DataFrame, rng: DateRange | None = None) -> DataFrame:
    """Payments filed on a day of the range; the storage day decides range and date."""
    rng = as_range(rng)
    return payments.where(F.col("day").between(rng.start_s, rng.end_s))


def _gross_daily(payments: DataFrame, rng: DateRange) -> DataFrame:
    return payments_in_range(payments, rng).groupBy(date_of_seconds("day").alias("period")).agg(gross_sum().alias("gross"))


def net_revenue_daily(
    payments: DataFrame, rng: DateRange | None = None, share: Decimal | str = DEFAULT_SHARE
) -> DataFrame:
    """Per day: payment rows, distinct payers, exact gross and net revenue."""
    kept = payments_in_range(payments, rng)
    daily = kept.groupBy(date_of_seconds("day").alias("period")).agg(
        F.count("*").alias("payments"),
        F.count_distinct("event_user").alias("payers"),
        gross_sum().alias("gross"),
    )
    return _series(daily.withColumn("net", net_of(F.col("gross"), share)))


def _arpu_total(payments: DataFrame, actives: DataFrame, rng: DateRange, share) -> DataFrame:
    # Both sides hold exactly one row; the active count is a scalar subquery.
    gross = payments_in_range(payments, rng).agg(gross_sum().alias("gross"))
    return gross.select(net_ratio(F.col("gross"), actives.select("mau").scalar(), share).alias("arpu"))


def arpu_total_snapshot(
    snapshots: DataFrame, payments: DataFrame, rng: DateRange | None = None, share=DEFAULT_SHARE
) -> DataFrame:
    """Net revenue of the range per active player of the closing snapshot."""
    rng = as_range(rng)
    return _arpu_total(payments, audience.mau_total_snapshot(snapshots, rng), rng, share)


def arpu_total_activity(
    player_days: DataFrame, payments: DataFrame, rng: DateRange | None = None, share=DEFAULT_SHARE
) -> DataFrame:
    """Net revenue of the range per distinct player active in the range."""
    rng = as_range(rng)
    return _arpu_total(payments, audience.mau_total_activity(player_days, rng), rng, share)


def _daily_arpu(dau: DataFrame, payments: DataFrame, rng: DateRange, share) -> DataFrame:
    # The revenue side holds at most one row per day of the range.
    revenue = F.broadcast(_gross_daily(payments, rng))
    joined = dau.join(revenue, "period", "left")
    return _series(joined.select("period", net_ratio(F.col("gross"), F.col("dau"), share).alias("arpu")))


def arpu_daily_snapshot(
    snapshots: DataFrame, payments: DataFrame, rng: DateRange | None = None, share=DEFAULT_SHARE
) -> DataFrame:
    """Per described day, that day's net revenue per snapshot-active player."""
    rng = as_range(rng)
    return _daily_arpu(audience.dau_snapshot_unordered(snapshots, rng), payments, rng, share)


def arpu_daily_activity(
    player_days: DataFrame, payments: DataFrame, rng: DateRange | None = None, share=DEFAULT_SHARE
) -> DataFrame:
    """Per day, that day's net revenue per active player row of the sparse table."""
    rng = as_range(rng)
    return _daily_arpu(audience.dau_activity_unordered(player_days, rng), payments, rng, share)


def _arppu(gross, payers, share) -> F.Column:
    return net_ratio(gross, payers, share).alias("arppu")


def arppu_total(payments: DataFrame, rng: DateRange | None = None, share=DEFAULT_SHARE) -> DataFrame:
    """Net revenue per distinct paying player over the range (one row)."""
    kept = payments_in_range(payments, rng)
    return kept.agg(_arppu(gross_sum(), F.count_distinct("event_user"), share))


def range_revenue_summary(actives: DataFrame, payments: DataFrame, rng: DateRange | None = None, share=DEFAULT_SHARE) -> DataFrame:
    """One row: the range's active players (`actives`, one row with `mau`), ARPU and ARPPU.

    Payments are aggregated once for both ratios; the active count is a scalar
    subquery, computed once however often it is read.
    """
    mau = actives.select("mau").scalar()
    totals = payments_in_range(payments, rng).agg(
        gross_sum().alias("gross"), F.count_distinct("event_user").alias("payers")
    )
    return totals.select(
        mau.alias("mau"),
        net_ratio(F.col("gross"), mau, share).alias("arpu"),
        _arppu(F.col("gross"), F.col("payers"), share),
    )


def arppu_daily_unordered(payments: DataFrame, rng: DateRange | None = None, share=DEFAULT_SHARE) -> DataFrame:
    kept = payments_in_range(payments, rng)
    return kept.groupBy(date_of_seconds("day").alias("period")).agg(
        _arppu(gross_sum(), F.count_distinct("event_user"), share)
    )


def arppu_daily(payments: DataFrame, rng: DateRange | None = None, share=DEFAULT_SHARE) -> DataFrame:
    """Per day, net revenue per distinct paying player of that day."""
    return _series(arppu_daily_unordered(payments, rng, share))


def audience_revenue_daily(
    dau: DataFrame, payments: DataFrame, rng: DateRange | None = None, share=DEFAULT_SHARE
) -> DataFrame:
    """Per period: a dau series beside the daily ARPU and ARPPU it shares its inputs with.

    Payments are aggregated once per day (net revenue and distinct payers) and
    full-outer joined to `dau`. `arpu` is set on periods of `dau`, `arppu` on
    periods with payments, as the single series would give them; each side holds
    at most one row per period. Other columns of `dau` are carried along.
    """
    rng = as_range(rng)
    daily = payments_in_range(payments, rng).groupBy(date_of_seconds("day").alias("period")).agg(
        gross_sum().alias("gross"),
        F.count_distinct("event_user").alias("payers"),
        F.lit(True).alias("_paid"),
    )
    joined = dau.withColumn("_active", F.lit(True)).join(daily, "period", "full")
    carried = [c for c in dau.columns if c != "period"]
    return joined.select(
        "period",
        *carried,
        F.when(F.col("_active"), net_ratio(F.col("gross"), F.col("dau"), share)).alias("arpu"),
        F.when(F.col("_paid"), _arppu(F.col("gross"), F.col("payers"), share)).alias("arppu"),
    )


# Days after the cohort date up to which cohort revenue is accumulated.
LTV_DAYS = (0, 7, 30)


def payer_ltv_cohort(
    player_days: DataFrame, payments: DataFrame, rng: DateRange | None = None, share=DEFAULT_SHARE, after=LTV_DAYS
) -> DataFrame:
    """Per first-activity date in the range: new players and the net revenue they brought k days on.

    A cohort is the players whose first activity (earliest `last_active` over the
    whole table) falls on that date. `net_d<k>` sums, exactly, the net revenue of
    the cohort's payments filed from the cohort date to k days after it (0 when
    none); `ltv_d<K>` divides the largest horizon's revenue by the new players.
    Both are NULL for a cohort whose k days reach beyond the last day with a payment.
    Payments are reduced per (player, date) before the join, and the join and
    the per-player sums share one partitioning by player.
    """
    rng = as_range(rng)
    horizon = max(after)
    lo, hi = rng.start_s // D, rng.end_s // D
    cohort = audience.first_activity_days(player_days).where(F.col("cohort").between(lo, hi))
    paid = (
        payments.where(F.col("event_user").isNotNull() & F.col("day").between(rng.start_s, rng.end_s + horizon * D))
        .groupBy("event_user", floor_div("day", D).alias("pd"))
        .agg(F.sum("offer_price").alias("g"))
    )
    lag = F.col("pd") - F.col("cohort")
    per_player = (
        cohort.join(paid, "event_user", "left")
        .groupBy("event_user", "cohort")
        .agg(*[F.sum(F.when(lag.between(0, k), F.col("g"))).alias(f"_g{k}") for k in after])
    )
    zero = F.lit(0).cast(GROSS_TYPE)
    per_cohort = per_player.groupBy("cohort").agg(
        F.count("*").alias("new_players"),
        *[F.coalesce(gross_sum(f"_g{k}"), zero).alias(f"_g{k}") for k in after],
    )
    last = payments.agg(F.max(floor_div("day", D))).scalar()
    known = {k: F.when(F.col("cohort") + k <= last, F.col(f"_g{k}")) for k in after}
    return per_cohort.select(
        date_of_seconds(F.col("cohort") * D).alias("period"),
        "new_players",
        *[net_of(known[k], share).alias(f"net_d{k}") for k in after],
        net_ratio(known[horizon], F.col("new_players"), share).alias(f"ltv_d{horizon}"),
    ).orderBy("period")


def payer_conversion_daily(player_days: DataFrame, payments: DataFrame, rng: DateRange | None = None) -> DataFrame:
    """Per activity day with dau > 0: distinct payers of the day over active player rows."""
    rng = as_range(rng)
    dau = audience.dau_activity_unordered(player_days, rng).where(F.col("dau") > 0)
    payers = payments_in_range(payments, rng).groupBy(date_of_seconds("day").alias("period")).agg(
        F.count_distinct("event_user").alias("payers")
    )
    joined = dau.join(F.broadcast(payers), "period", "left").select(
        "period", "dau", F.coalesce(F.col("payers"), F.lit(0)).cast("long").alias("payers")
    )
    return _series(joined.withColumn("conversion", unrounded_ratio(F.col("payers"), F.col("dau"))))


def payer_revenue(payments: DataFrame, rng: DateRange | None = None, share=DEFAULT_SHARE) -> DataFrame:
    """Per paying player: payments, exact gross and net spend, first and last payment day."""
    kept = payments_in_range(payments, rng).where(F.col("event_user").isNotNull())
    per_player = kept.groupBy("event_user").agg(
        F.count("*").alias("payments"),
        gross_sum().alias("gross"),
        F.min("day").alias("_first"),
        F.max("day").alias("_last"),
    )
    return per_player.select(
        "event_user",
        "payments",
        "gross",
        net_of(F.col("gross"), share).alias("net"),
        date_of_seconds("_first").alias("first_day"),
        date_of_seconds("_last").alias("last_day"),
    )


def revenue_by_price_point(payments: DataFrame, rng: DateRange | None = None) -> DataFrame:
    """Per day and offer price: purchases, distinct payers and exact gross revenue."""
    kept = payments_in_range(payments, rng)
    grouped = kept.groupBy(date_of_seconds("day").alias("period"), "offer_price").agg(
        F.count("*").alias("purchases"), F.count_distinct("event_user").alias("payers")
    )
    return grouped.withColumn(
        "gross", (F.col("offer_price") * F.col("purchases")).cast(GROSS_TYPE)
    ).orderBy(F.asc_nulls_last("period"), F.asc_nulls_last("offer_price"))


def spend_quantiles_daily(
    payments: DataFrame, rng: DateRange | None = None, window_days: int = 30, percents: Collection[int] = (50, 90, 99)
) -> DataFrame:
    """Per day with purchases: exact quantiles of the price paid, that day and over the trailing days.

    `p90` is the lowest price that at least 90 % of the day's purchases didn't exceed, and
    `p90_trailing` the same over the `window_days` days that end with it. Payments without a price
    take no part. Purchases shrink to one count per day and price before they are dealt to the
    windows that hold them, so what is shuffled follows the number of price points.
    """
    rng = as_range(rng)
    priced = payments.where(F.col("day").between(rng.start_s - (window_days - 1) * D, rng.end_s) & F.col("offer_price").isNotNull())
    counts = priced.groupBy(date_of_seconds("day").alias("filed"), "offer_price").agg(F.count("*").alias("n"))
    windows = F.explode(F.sequence("filed", F.date_add("filed", window_days - 1)))
    dealt = counts.withColumn("period", windows).where(F.col("period").between(rng.start, rng.end))
    prices = dealt.groupBy("period", "offer_price").agg(
        F.sum(F.when(F.col("filed") == F.col("period"), F.col("n")).otherwise(0)).alias("day_n"), F.sum("n").alias("trailing_n")
    )
    whole = Window.partitionBy("period")
    upwards = whole.orderBy("offer_price")
    shares = prices.select(
        "period", "offer_price", "day_n", "trailing_n",
        *[F.sum(f"{c}_n").over(upwards).alias(f"{c}_upto") for c in ("day", "trailing")],
        *[F.sum(f"{c}_n").over(whole).alias(f"{c}_all") for c in ("day", "trailing")],
    ).where("day_all > 0")

    def quantiles(c: str, suffix: str) -> list:
        return [
            F.min(F.when(F.col(f"{c}_upto") * 100 >= F.col(f"{c}_all") * p, F.col("offer_price"))).alias(f"p{p}{suffix}") for p in percents
        ]

    return _series(
        shares.groupBy("period").agg(
            F.sum("day_n").alias("purchases"), *quantiles("day", ""), F.sum("trailing_n").alias("purchases_trailing"), *quantiles("trailing", "_trailing")
        )
    )


def new_payers_daily(payments: DataFrame, rng: DateRange | None = None) -> DataFrame:
    """Per day of the range: players whose first payment over the whole table is filed that day.

    `first_gross` is what they spent on that first day (exact); payments with a
    NULL player count for no one, and a payment with a NULL price still marks a
    first day. One grouping per (player, day) with a map-side partial aggregate,
    then the earliest day per player.
    """
    rng = as_range(rng)
    per_day = (
        payments.where(F.col("event_user").isNotNull() & F.col("day").isNotNull())
        .groupBy("event_user", "day")
        .agg(F.sum("offer_price").alias("g"))
    )
    first = per_day.groupBy("event_user").agg(F.min_by("g", "day").alias("g"), F.min("day").alias("day"))
    kept = first.where(F.col("day").between(rng.start_s, rng.end_s))
    return _series(
        kept.groupBy(date_of_seconds("day").alias("period")).agg(
            F.count("*").alias("new_payers"), gross_sum("g").alias("first_gross")
        )
    )


# Lower bounds of the payer spend tiers: gross spend over the range, in offer_price units.
SPEND_TIER_FLOORS = (Decimal("0"), Decimal("5"), Decimal("20"), Decimal("100"))


def payer_spend_tiers(
    payments: DataFrame, rng: DateRange | None = None, floors=SPEND_TIER_FLOORS, share=DEFAULT_SHARE
) -> DataFrame:
    """Paying players binned by their gross spend over the range, with each tier's revenue.

    A player falls in the tier of the largest floor at or below their exact gross
    (`tier_floor`; `tier_ceiling` is the next floor, NULL for the top tier);
    players below every floor form a tier with a NULL floor. Payments with a NULL
    player or price count for no tier. `gross_share` is the tier's gross over the
    gross of all tiers. Spend is summed per player with a map-side partial
    aggregate; the tiers are a handful of rows, totalled by a window over them.
    """
    bounds = sorted(Decimal(str(b)) for b in floors)
    kept = payments_in_range(payments, rng).where(F.col("event_user").isNotNull() & F.col("offer_price").isNotNull())
    per_player = kept.groupBy("event_user").agg(gross_sum().alias("gross"), F.count("*").alias("payments"))
    gross = F.col("gross")
    floor_col, ceiling_col = F.lit(None).cast(GROSS_TYPE), F.lit(bounds[0] if bounds else None).cast(GROSS_TYPE)
    for i, b in enumerate(bounds):
        nxt = bounds[i + 1] if i + 1 < len(bounds) else None
        at_least = gross >= F.lit(b)
        floor_col = F.when(at_least, F.lit(b).cast(GROSS_TYPE)).otherwise(floor_col)
        ceiling_col = F.when(at_least, F.lit(nxt).cast(GROSS_TYPE)).otherwise(ceiling_col)
    tiers = per_player.groupBy(floor_col.alias("tier_floor"), ceiling_col.alias("tier_ceiling")).agg(
        F.count("*").alias("players"), F.sum("payments").alias("payments"), gross_sum("gross").alias("gross")
    )
    # At most one row per floor and one below them all: a window over every tier is bounded.
    total = F.sum("gross").over(Window.partitionBy())
    return tiers.select(
        "tier_floor",
        "tier_ceiling",
        "players",
        "payments",
        "gross",
        net_of(F.col("gross"), share).alias("net"),
        unrounded_ratio(F.col("gross"), total).alias("gross_share"),
    ).orderBy(F.asc_nulls_first("tier_floor"))


def top_payers(payments: DataFrame, rng: DateRange | None = None, k: int = 10) -> DataFrame:
    """Players with the highest gross spend; rank = 1 + players with strictly larger gross.

    Every player whose rank is at most k is returned, so ties at the boundary are
    kept. Only the k largest totals ever meet in one task: a per-partition top-k
    finds the k-th largest gross, and the ranks are taken over the at most k
    distinct totals at or above it.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    kept = payments_in_range(payments, rng).where(F.col("event_user").isNotNull())
    per_player = (
        kept.groupBy("event_user")
        .agg(gross_sum().alias("gross"), F.count("*").alias("payments"))
        .where(F.col("gross").isNotNull())
    )
    # The k-th largest gross, evaluated once as a scalar subquery.
    threshold = per_player.orderBy(F.desc("gross")).limit(k).agg(F.min("gross")).scalar()
    leaders = per_player.where(F.col("gross") >= threshold)
    # At most k distinct totals reach the threshold; rank each total once.
    totals = leaders.groupBy("gross").agg(F.count("*").alias("_n"))
    higher = Window.orderBy(F.desc("gross")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = totals.select(
        "gross", (F.coalesce(F.sum("_n").over(higher), F.lit(0)) + 1).cast("int").alias("rank")
    )
    ranked = leaders.join(F.broadcast(ranks), "gross")
    return ranked.select("event_user", F.col("gross").cast(GROSS_TYPE).alias("gross"), "payments", "rank").orderBy(
        "rank", "event_user"
    )


# ---------------------------------------------------------------- check SQL
# DuckDB statements over tables registered as views under their own names, for
# the default range 2023-05-01 .. 2023-05-31 and share 0.66; ratios use integer
# arithmetic so that the rounding of ties is exact.

_IN_RANGE = "day BETWEEN 1682899200 AND 1685491200"
_P_DAY = date_of_seconds_sql("day")
_NET_EXACT = "CAST(CAST(SUM(offer_price) AS DECIMAL(30, 2)) * 0.66 AS DECIMAL(38, 4))"

def _cohort_gross_sql(k: int) -> str:
    return f"COALESCE(SUM(offer_price) FILTER (WHERE pd - c BETWEEN 0 AND {k}), 0)"


_KNOWN_SQL = "CASE WHEN c + {k} <= (SELECT FLOOR(MAX(day) / 86400) FROM payments) THEN"
PAYER_LTV_COHORT_SQL = (
    "WITH f AS (SELECT event_user, CAST(FLOOR(MIN(last_active) / 86400000) AS BIGINT) AS c FROM player_days "
    "WHERE event_user IS NOT NULL AND last_active IS NOT NULL GROUP BY 1), "
    "co AS (SELECT * FROM f WHERE c BETWEEN 19478 AND 19508), "
    "p AS (SELECT event_user, CAST(FLOOR(day / 86400) AS BIGINT) AS pd, offer_price FROM payments "
    "WHERE event_user IS NOT NULL AND day BETWEEN 1682899200 AND 1688083200) "
    "SELECT CAST(to_timestamp(c * 86400) AS DATE) AS period, COUNT(DISTINCT co.event_user) AS new_players, "
    + ", ".join(f"{_KNOWN_SQL.format(k=k)} CAST({_cohort_gross_sql(k)} * 0.66 AS DECIMAL(38, 4)) END AS net_d{k}" for k in (0, 7, 30))
    + f", {_KNOWN_SQL.format(k=30)} "
    + rounded_ratio_sql(f"(CAST({_cohort_gross_sql(30)} * 100 AS HUGEINT) * 66)", "COUNT(DISTINCT co.event_user)", 4)
    + " END AS ltv_d30 FROM co LEFT JOIN p USING (event_user) GROUP BY c ORDER BY period"
)
NET_REVENUE_DAILY_BODY_SQL = (
    f"SELECT {_P_DAY} AS period, COUNT(*) AS payments, COUNT(DISTINCT event_user) AS payers, "
    f"CAST(SUM(offer_price) AS DECIMAL(38, 2)) AS gross, {_NET_EXACT} AS net FROM payments "
    f"WHERE {_IN_RANGE} GROUP BY 1"
)
NET_REVENUE_DAILY_SQL = NET_REVENUE_DAILY_BODY_SQL + " ORDER BY period"
_REVENUE_TOTAL = f"SELECT {NET_UNITS_SQL} AS x FROM payments WHERE {_IN_RANGE}"
_REVENUE_DAILY = f"SELECT {_P_DAY} AS period, {NET_UNITS_SQL} AS x FROM payments WHERE {_IN_RANGE} GROUP BY 1"

ARPU_TOTAL_SNAPSHOT_SQL = (
    f"WITH r AS ({_REVENUE_TOTAL}), m AS ({audience.MAU_TOTAL_SNAPSHOT_SQL}) "
    f"SELECT {rounded_ratio_sql('r.x', 'm.mau', 4)} AS arpu FROM r, m"
)
ARPU_TOTAL_ACTIVITY_SQL = (
    f"WITH r AS ({_REVENUE_TOTAL}), m AS ({audience.MAU_TOTAL_ACTIVITY_SQL}) "
    f"SELECT {rounded_ratio_sql('r.x', 'm.mau', 4)} AS arpu FROM r, m"
)
ARPU_DAILY_SNAPSHOT_BODY_SQL = (
    f"WITH dau AS ({audience.DAU_SNAPSHOT_BODY_SQL}), rev AS ({_REVENUE_DAILY}) "
    f"SELECT dau.period, {rounded_ratio_sql('rev.x', 'dau.dau', 4)} AS arpu "
    "FROM dau LEFT JOIN rev ON dau.period = rev.period"
)
ARPU_DAILY_SNAPSHOT_SQL = ARPU_DAILY_SNAPSHOT_BODY_SQL + " ORDER BY period"
ARPU_DAILY_ACTIVITY_BODY_SQL = (
    f"WITH dau AS ({audience.DAU_ACTIVITY_BODY_SQL}), rev AS ({_REVENUE_DAILY}) "
    f"SELECT dau.period, {rounded_ratio_sql('rev.x', 'dau.dau', 4)} AS arpu "
    "FROM dau LEFT JOIN rev ON dau.period = rev.period"
)
ARPU_DAILY_ACTIVITY_SQL = ARPU_DAILY_ACTIVITY_BODY_SQL + " ORDER BY period"
ARPPU_TOTAL_SQL = (
    f"SELECT {rounded_ratio_sql(NET_UNITS_SQL, 'COUNT(DISTINCT event_user)', 4)} AS arppu "
    f"FROM payments WHERE {_IN_RANGE}"
)
ARPPU_DAILY_BODY_SQL = (
    f"SELECT {_P_DAY} AS period, {rounded_ratio_sql(NET_UNITS_SQL, 'COUNT(DISTINCT event_user)', 4)} AS arppu "
    f"FROM payments WHERE {_IN_RANGE} GROUP BY 1"
)
ARPPU_DAILY_SQL = ARPPU_DAILY_BODY_SQL + " ORDER BY period"
PAYER_CONVERSION_DAILY_SQL = (
    f"WITH dau AS ({audience.DAU_ACTIVITY_BODY_SQL}), "
    f"p AS (SELECT {_P_DAY} AS period, COUNT(DISTINCT event_user) AS payers FROM payments WHERE {_IN_RANGE} GROUP BY 1) "
    "SELECT dau.period, dau.dau, COALESCE(p.payers, 0) AS payers, "
    "CAST(COALESCE(p.payers, 0) AS DOUBLE) / dau.dau AS conversion "
    "FROM dau LEFT JOIN p ON dau.period = p.period WHERE dau.dau > 0 ORDER BY period"
)
PAYER_REVENUE_SQL = (
    "SELECT event_user, COUNT(*) AS payments, CAST(SUM(offer_price) AS DECIMAL(38, 2)) AS gross, "
    f"{_NET_EXACT} AS net, {date_of_seconds_sql('MIN(day)')} AS first_day, "
    f"{date_of_seconds_sql('MAX(day)')} AS last_day FROM payments "
    f"WHERE {_IN_RANGE} AND event_user IS NOT NULL GROUP BY event_user"
)
REVENUE_BY_PRICE_POINT_SQL = (
    f"SELECT {_P_DAY} AS period, offer_price, COUNT(*) AS purchases, COUNT(DISTINCT event_user) AS payers, "
    "CAST(offer_price * COUNT(*) AS DECIMAL(38, 2)) AS gross FROM payments "
    f"WHERE {_IN_RANGE} GROUP BY 1, 2 ORDER BY period, offer_price"
)


def _price_at(percent: int, which: str = "") -> str:
    return f"list_sort(LIST(offer_price){which})[({percent} * COUNT(*){which} + 99) // 100]"


_TODAY = " FILTER (WHERE filed = period)"
SPEND_QUANTILES_DAILY_SQL = (
    f"WITH p AS (SELECT {_P_DAY} AS filed, offer_price FROM payments WHERE offer_price IS NOT NULL), "
    f"d AS (SELECT DISTINCT {_P_DAY} AS period FROM payments WHERE offer_price IS NOT NULL AND {_IN_RANGE}) "
    f"SELECT period, COUNT(*){_TODAY} AS purchases, "
    f"{_price_at(50, _TODAY)} AS p50, {_price_at(90, _TODAY)} AS p90, {_price_at(99, _TODAY)} AS p99, "
    "COUNT(*) AS purchases_trailing, "
    f"{_price_at(50)} AS p50_trailing, {_price_at(90)} AS p90_trailing, {_price_at(99)} AS p99_trailing "
    "FROM d JOIN p ON filed BETWEEN period - 29 AND period GROUP BY period ORDER BY period"
)
NEW_PAYERS_DAILY_SQL = (
    "WITH d AS (SELECT event_user, day, SUM(offer_price) AS g FROM payments "
    "WHERE event_user IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2), "
    "f AS (SELECT event_user, MIN(day) AS day FROM d GROUP BY 1) "
    f"SELECT {_P_DAY} AS period, COUNT(*) AS new_payers, CAST(SUM(g) AS DECIMAL(38, 2)) AS first_gross "
    f"FROM f JOIN d USING (event_user, day) WHERE {_IN_RANGE} GROUP BY 1 ORDER BY period"
)
PAYER_SPEND_TIERS_SQL = (
    "WITH pp AS (SELECT event_user, CAST(SUM(offer_price) AS DECIMAL(38, 2)) AS gross, COUNT(*) AS payments "
    f"FROM payments WHERE {_IN_RANGE} AND event_user IS NOT NULL AND offer_price IS NOT NULL GROUP BY 1), "
    "t AS (SELECT CASE WHEN gross >= 100 THEN 100 WHEN gross >= 20 THEN 20 WHEN gross >= 5 THEN 5 "
    "WHEN gross >= 0 THEN 0 END AS tier_floor, "
    "CASE WHEN gross >= 100 THEN NULL WHEN gross >= 20 THEN 100 WHEN gross >= 5 THEN 20 "
    "WHEN gross >= 0 THEN 5 ELSE 0 END AS tier_ceiling, gross, payments FROM pp) "
    "SELECT CAST(tier_floor AS DECIMAL(38, 2)) AS tier_floor, CAST(tier_ceiling AS DECIMAL(38, 2)) AS tier_ceiling, "
    "COUNT(*) AS players, SUM(payments) AS payments, CAST(SUM(gross) AS DECIMAL(38, 2)) AS gross, "
    "CAST(SUM(gross) * 0.66 AS DECIMAL(38, 4)) AS net, "
    "CAST(SUM(gross) AS DOUBLE) / (SELECT CAST(SUM(gross) AS DOUBLE) FROM pp) AS gross_share "
    "FROM t GROUP BY 1, 2 ORDER BY tier_floor NULLS FIRST"
)
TOP_PAYERS_SQL = (
    "WITH g AS (SELECT event_user, SUM(offer_price) AS gross, COUNT(*) AS payments FROM payments "
    f"WHERE {_IN_RANGE} AND event_user IS NOT NULL GROUP BY event_user HAVING SUM(offer_price) IS NOT NULL), "
    "r AS (SELECT event_user, gross, payments, 1 + (SELECT COUNT(*) FROM g h WHERE h.gross > g.gross) AS rank FROM g) "
    "SELECT event_user, CAST(gross AS DECIMAL(38, 2)) AS gross, payments, CAST(rank AS INTEGER) AS rank "
    "FROM r WHERE rank <= 10 ORDER BY rank, event_user"
)
