"""Exact money arithmetic and rounded ratios.

Revenue is summed exactly as decimals and scaled by the revenue share after the
sum. Ratios are rounded once, half away from zero, from the exact quotient:
the quotient is split into an integral part and a remainder with decimal
integer division, so no intermediate rounding can move a tie.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

DEFAULT_SHARE = Decimal("0.66")

GROSS_TYPE = DecimalType(38, 2)
NET_TYPE = DecimalType(38, 4)


def share_literal(share: Decimal | str | float = DEFAULT_SHARE) -> Column:
    """The revenue share as an exact decimal literal."""
    return F.lit(Decimal(str(share)))


def gross_sum(price: Column | str = "offer_price") -> Column:
    """Exact sum of non-NULL prices; NULL when there is none."""
    return F.sum(price).cast(GROSS_TYPE)


def net_of(gross: Column, share: Decimal | str | float = DEFAULT_SHARE) -> Column:
    """Gross revenue times the revenue share, exact, scale 4."""
    return (gross * share_literal(share)).cast(NET_TYPE)


def rounded_ratio(num: Column, den: Column, digits: int = 2) -> Column:
    """num / den rounded once to `digits` decimals, halves away from zero, as double.

    NULL when either operand is NULL or the divisor is zero. `num` may be a
    decimal with at most 6 fractional digits or an integer; `den` is an integer.
    """
    scaled = num.cast(DecimalType(38, 6)) * F.lit(10**digits)
    mag = F.abs(scaled)
    div = F.abs(den.cast("long"))
    safe_div = F.when(div != 0, div)
    # `div` is exact integral division on decimals; it has no DataFrame helper.
    whole = F.call_function("div", mag, safe_div)
    rest = mag - whole * safe_div
    units = whole + F.when(rest * 2 >= safe_div, F.lit(1)).otherwise(F.lit(0))
    negative = (scaled < 0) != (den < 0)
    signed = F.when(negative & (units != 0), -units).otherwise(units)
    return (signed.cast("double") / F.lit(float(10**digits))).cast("double")


def net_ratio(gross: Column, den: Column, share: Decimal | str | float = DEFAULT_SHARE) -> Column:
    """gross x share / den, rounded once to 2 decimals, for a share with any number of decimals.

    The share enters as a whole number over a power of ten, so nothing is cut
    off before the division.
    """
    exact = Decimal(str(share))
    decimals = max(0, -exact.as_tuple().exponent)
    return rounded_ratio(gross * F.lit(Decimal(int(exact.scaleb(decimals)))), den.cast("long") * F.lit(10**decimals))


def unrounded_ratio(num: Column, den: Column) -> Column:
    """num / den as double; NULL on a zero divisor or NULL operand."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def rounded_ratio_sql(numerator: str, divisor: str, numerator_scale: int = 0) -> str:
    """DuckDB text of `rounded_ratio` for checks: integer arithmetic only.

    `numerator` is an integer expression worth numerator / 10**numerator_scale;
    the result is rounded half away from zero to 2 decimals.
    """
    m = 10**numerator_scale
    return (
        f"(CASE WHEN ({divisor}) IS NULL OR ({divisor}) = 0 OR ({numerator}) IS NULL THEN NULL "
        f"ELSE CAST(sign({numerator}) * sign({divisor}) * ((200 * abs({numerator}) + {m} * abs({divisor})) "
        f"// (2 * {m} * abs({divisor}))) AS DOUBLE) / 100 END)"
    )


# Net revenue in units of 1e-4: gross cents times the default share of 66%.
NET_UNITS_SQL = "(CAST(SUM(offer_price) * 100 AS HUGEINT) * 66)"
