"""Exact rounding rules for money, ratios and line margins.

Doubles are summed in an order that depends on partitioning, so money is first
rounded half away from zero to four places as a decimal, summed exactly, and
only then rounded and turned back into a double.  Results are therefore the
same for any partition count and any cluster size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, StructField, StructType

# Four-place money value, and the width its sums are held at.
MONEY4 = DecimalType(28, 4)
SUM4 = DecimalType(38, 4)
INT38 = DecimalType(38, 0)
# Wide decimal used to round a double at its shortest decimal representation.
WIDE = DecimalType(38, 18)
# A sum of money: exact, and beside it the sum of amounts too large for that.
MONEY_TOTAL = StructType([StructField("large", DoubleType()), StructField("exact", SUM4)])
# Largest quotient, and largest operand, handled by the integer path of
# ratio_half_up; beyond them decimal division is used.
_EXACT_LIMIT = 1e14
_OPERAND_LIMIT = 1e24
# Below this size, a double times a power of ten is off by far less than _NEAR_TIE.
_PLAIN_LIMIT = 1e9
_NEAR_TIE = 1e-6


def money4(col: Column | str) -> Column:
    """A double rounded half away from zero to four places, as DECIMAL(28,4).

    Values beyond 24 integer digits, and infinities, do not fit and give null.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(MONEY4)


def money(col: str) -> Column:
    """An amount as a total of one: its exact part, and its value where that can't hold it.

    Totals order as the amounts do, because ``large`` comes first.
    """
    c, exact = F.col(col), money4(col)
    return F.struct(
        F.when(exact.isNull(), c).otherwise(0.0).alias("large"),
        F.when(exact.isNull() & c.isNotNull(), F.lit(0).cast(MONEY4)).otherwise(exact).alias("exact"),
    )


def money_sum(total: Column) -> Column:
    """Aggregate: the total of totals.  No amount is left out, however large."""
    return F.struct(F.coalesce(F.sum(total["large"]), F.lit(0.0)).alias("large"), F.sum(total["exact"]).alias("exact"))


def half_up_double(total: Column, places: int = 4) -> Column:
    """A total rounded half away from zero to ``places``, as a double.

    A total that holds amounts beyond the exact part has no such places; it is their plain sum.
    """
    exact = total["exact"]
    return F.when(total["large"] == 0, F.round(exact, places).cast("double")).otherwise(exact.cast("double") + total["large"])


def money_ratio(total: Column, other: Column, places: int = 4) -> Column:
    """A total over another one, rounded like :func:`ratio_half_up`."""
    plain = F.round(F.try_divide(half_up_double(total), half_up_double(other)), places)
    exact = (total["large"] == 0) & (other["large"] == 0)
    return F.when(exact, ratio_half_up(total["exact"], other["exact"], places)).otherwise(plain)


def money_mean(total: Column, count: Column, places: int = 4) -> Column:
    """A total over a count, rounded like :func:`ratio_half_up`."""
    return money_ratio(total, F.struct(F.lit(0.0).alias("large"), count.cast(SUM4).alias("exact")), places)


def ratio_half_up(num: Column, den: Column, places: int = 4) -> Column:
    """``num / den`` rounded half away from zero to ``places``, as a double.

    Both arguments are exact values with at most four decimals (decimal sums
    or counts).  The quotient is formed in integer arithmetic so that no
    intermediate rounding can move it across a tie: with ``n = num * 10**4``
    and ``d = den * 10**4``, the result is
    ``sign * floor((2|n| * 10**places + |d|) / (2|d|)) / 10**places``.
    Quotients above 1e14 in size fall back to decimal division.  Null when
    ``den`` is zero.
    """
    small_operands = (F.abs(num.cast("double")) < F.lit(_OPERAND_LIMIT)) & (
        F.abs(den.cast("double")) < F.lit(_OPERAND_LIMIT)
    )
    n = (F.when(small_operands, num).cast(DecimalType(28, 4)) * F.lit(10_000)).cast(INT38)
    d = (F.when(small_operands, den).cast(DecimalType(28, 4)) * F.lit(10_000)).cast(INT38)
    scale = 10 ** places
    numerator = F.abs(n) * F.lit(2 * scale).cast(INT38) + F.abs(d)
    denominator = F.abs(d) * F.lit(2).cast(INT38)
    floor_q = F.call_function("div", numerator, denominator)
    sign = (F.signum(n) * F.signum(d)).cast("long")
    approx = F.try_divide(num.cast("double"), den.cast("double"))
    return (
        F.when(den == 0, F.lit(None).cast("double"))
        .when(
            small_operands & (F.abs(approx) < F.lit(_EXACT_LIMIT)),
            (sign * floor_q).cast("double") / F.lit(float(scale)),
        )
        .otherwise(F.round(F.try_divide(num.cast(SUM4), den.cast(SUM4)), places).cast("double"))
    )


def round_half_even_binary(col: Column, places: int = 4) -> Column:
    """Round a double to ``places`` as Python's ``round`` does: ties to even.

    The double is read at its shortest decimal form, which equals its exact
    binary value except within one unit in the last place, so the result can
    differ from exact binary rounding only when the value lies within about
    1e-16 of a tie.  Values too large for the wide decimal (or not finite) are
    returned as they are; they have no fractional digits to round.  Only values
    near a tie, and large ones, need decimals; the others are rounded as doubles,
    which gives the same results several times faster.
    """
    wide = col.try_cast(WIDE)
    exact = F.when(wide.isNull(), col).otherwise(F.bround(wide, places).cast("double"))
    scaled = col * F.lit(10.0 ** places)
    plain = (F.abs(scaled) < _PLAIN_LIMIT) & (F.abs(scaled - F.rint(scaled)) < 0.5 - _NEAR_TIE)
    return F.when(plain, F.rint(scaled) / F.lit(10.0 ** places) + F.lit(0.0)).otherwise(exact)  # adding 0.0 turns -0.0 into 0.0
