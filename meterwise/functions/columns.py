"""Column expressions shared by the reports.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; nothing leaves the JVM.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Money and miles carry at most two decimals in the trip files; repricing adds a few
# more. Sums run over this exact type so they do not depend on row order.
EXACT = T.DecimalType(24, 6)
# A trip amount as an exact decimal, for repricing (wide enough for any amount the files carry).
PRICE = T.DecimalType(20, 6)
# Values that lie closer together than this share of themselves differ by rounding only. Means of exact
# sums are off by far less than that, however large the sums are; sums of a rate per trip by more, as doubles are added.
ROUNDING = 1e-12
RATE_ROUNDING = 1e-9
# What a flag is trimmed of.
WHITE_SPACE = " \t\n\r\f\v"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum(c: str | Column) -> Column:
    """Order-independent sum of a double column: summed as a decimal, returned as a double.

    NULLs are skipped; the sum of only NULLs is NULL.
    """
    return F.sum(col_of(c).try_cast(EXACT)).cast(T.DoubleType())


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den``, NULL where ``den`` is 0 or NULL (never an error)."""
    return F.try_divide(col_of(num), col_of(den))


def clearly_above(a: str | Column, b: str | Column) -> Column:
    """``a > b`` for means of exact sums, where values that differ by rounding only are equal; NULL if either is."""
    return col_of(a) - col_of(b) > F.abs(col_of(b)) * ROUNDING


def at_least(a: str | Column, b: str | Column) -> Column:
    """``a >= b`` for means of rates per trip, where values that differ by rounding only are equal; NULL if either is."""
    return col_of(b) - col_of(a) <= F.abs(col_of(b)) * RATE_ROUNDING


def fee_factor(rate: float) -> Column:
    """Exact decimal ``1 - rate``."""
    return F.lit(Decimal(1) - Decimal(str(rate)))


def amount_micros(amount: str | Column) -> Column:
    """The exact decimal amount in millionths, as a long (NULL where it is not a number)."""
    return (col_of(amount).try_cast(PRICE) * F.lit(10**6)).try_cast(T.LongType())


def _long_fee_cents(micros_sql: str, rate: float) -> tuple[Column, Column]:
    """``round(amount * (1 - rate), 2)`` in whole cents from the amount in millionths, in long integers.

    The fee factor is a whole number at its own decimal scale, so the product
    is exact, and integer division rounds it half away from zero, as decimal
    rounding does. Returns (whether the product fits a long, the cents).
    """
    factor = Decimal(1) - Decimal(str(rate))
    scale = max(0, -factor.as_tuple().exponent)
    whole = int(factor.scaleb(scale))
    unit = 10 ** (4 + scale)
    half = unit // 2
    limit = (2**63 - 1 - half) // max(abs(whole), 1)
    m = f"({micros_sql})"
    sign = f"sign({m})" if whole >= 0 else f"-sign({m})"
    in_range = F.expr(f"{m} BETWEEN {-limit} AND {limit}")
    cents = F.expr(f"CAST({sign} AS BIGINT) * ((abs({m}) * {abs(whole)} + {half}) div {unit})")
    return in_range, cents


def cents_net_of_fee(micros: str, amount: str | Column, rate: float) -> Column:
    """``round(amount * (1 - rate), 2)`` in whole cents; column ``micros`` holds ``amount_micros(amount)``.

    Computed in long integers (far cheaper per row than decimal arithmetic);
    an amount too large for that (or for its millionths to fit a long) takes
    the decimal way.
    """
    in_range, cents = _long_fee_cents(f"`{micros}`", rate)
    exact = F.round(col_of(amount).try_cast(PRICE) * fee_factor(rate), 2)
    return F.when(in_range, cents).otherwise((exact * F.lit(100)).cast(T.LongType()))


def amount_net_of_fee(amount: str, rate: float) -> Column:
    """``round(amount * (1 - rate), 2)`` on the exact decimal value of column ``amount``, half away from zero.

    Computed in whole cents with long integers (see ``cents_net_of_fee``); the
    cents fit a double exactly, so dividing by 100 gives the same double as
    the decimal result. Amounts out of the long range take the decimal way.
    """
    micros = f"try_cast(try_cast(`{amount}` AS {PRICE.simpleString()}) * {10**6} AS BIGINT)"
    in_range, cents = _long_fee_cents(micros, rate)
    exact = F.round(F.col(amount).try_cast(PRICE) * fee_factor(rate), 2).cast(T.DoubleType())
    return F.when(in_range, cents.cast(T.DoubleType()) / F.lit(100.0)).otherwise(exact)


def wall_clock_micros(ts: str | Column) -> Column:
    """Microseconds since 1970 on the wall clock, from the fields of ``ts``, so that no session time zone can move them."""
    c = col_of(ts)
    minutes = (F.datediff(c, F.lit("1970-01-01")).cast("long") * 24 + F.hour(c)) * 60 + F.minute(c)
    return minutes * 60_000_000 + (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("long")


def normalised_flag(c: str | Column) -> Column:
    """Store-and-forward flag trimmed of white space and upper-cased; anything but ``Y``/``N`` is NULL."""
    v = F.upper(F.btrim(col_of(c), F.lit(WHITE_SPACE)))
    return F.when(v.isin("Y", "N"), v)


def year_month_label(ts: str | Column) -> Column:
    """``YYYY-MM`` of a timestamp."""
    return F.date_format(col_of(ts), "yyyy-MM")
