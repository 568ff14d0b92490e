"""Scalar column expressions shared by the operators.

All are built-in Spark expressions, so they run in whole-stage codegen and are
safe under ANSI mode: every ratio goes through ``try_divide`` and never throws.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

DEFAULT_AS_OF = "2027-01-01 00:00:00"
MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def timestamp_literal(value: str | dt.datetime | Column) -> Column:
    """A zone-less timestamp from a literal value or a column."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def date_literal(value: str | dt.date) -> Column:
    """A DATE literal."""
    return F.lit(str(value)).cast("date")


def elapsed_days(start: str | Column, as_of: str | dt.datetime | Column = DEFAULT_AS_OF) -> Column:
    """Whole 24-hour periods from ``start`` to ``as_of``, floored (negative if later).

    Counts elapsed time, not midnights: 23:59 before ``as_of`` is 0 days.
    """
    micros = F.timestamp_diff("MICROSECOND", col(start), timestamp_literal(as_of))
    return F.floor(micros / F.lit(float(MICROS_PER_DAY))).cast("int")


def day_of(ts: str | Column) -> Column:
    """The calendar day of a timestamp, as a DATE."""
    return F.to_date(col(ts))


def month_of(ts: str | Column) -> Column:
    """First day of the month, as a DATE."""
    return F.trunc(F.to_date(col(ts)), "month")


def month_offset(start_month: str | Column, month: str | Column) -> Column:
    """Calendar months from ``start_month`` to ``month``, ignoring the day."""
    a, b = col(start_month), col(month)
    return (F.lit(12) * (F.year(b) - F.year(a)) + F.month(b) - F.month(a)).cast("int")


def cents(amount: str | Column) -> Column:
    """Money as whole cents (amounts carry at most two decimals).

    Summing cents as BIGINT is exact and independent of row order, so totals
    are reproducible however the data is partitioned.
    """
    return F.rint(col(amount) * F.lit(100.0)).cast("bigint")


def money_sum(amount: str | Column) -> Column:
    """Exact sum of money; 0 when every value is null (or there are no rows)."""
    return F.coalesce(F.sum(cents(amount)), F.lit(0)).cast("double") / F.lit(100.0)


def money_sum_or_null(amount: str | Column) -> Column:
    """Exact sum of money; null when there is nothing to add."""
    return F.sum(cents(amount)).cast("double") / F.lit(100.0)


def money_mean(amount: str | Column) -> Column:
    """Exact-sum mean of the non-null amounts; null when there are none."""
    return F.try_divide(money_sum_or_null(amount), F.count(col(amount)).cast("double"))


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, null when den is 0 or either side is null."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def percent(num: str | Column, den: str | Column) -> Column:
    """100 * num / den, null when den is 0."""
    return F.try_divide(F.lit(100.0) * col(num).cast("double"), col(den).cast("double"))


def percent_or_zero(num: str | Column, den: str | Column) -> Column:
    """100 * num / den, 0 when den is 0."""
    return F.coalesce(percent(num, den), F.lit(0.0))


def meets_target(actual: str | Column, target: str | Column, higher_is_better: str | Column | bool = True) -> Column:
    """Whether ``actual`` reaches ``target``; a null or NaN actual never does."""
    a, t = col(actual), col(target)
    hib = F.lit(higher_is_better) if isinstance(higher_is_better, bool) else col(higher_is_better)
    ok = F.when(hib, a >= t).otherwise(a <= t)
    return F.when(a.isNull() | F.isnan(a) | t.isNull(), F.lit(False)).otherwise(ok)


def round_half_even(x: str | Column, digits: int = 1) -> Column:
    """Round half to even at ``digits`` decimals (6.25 -> 6.2 at one decimal)."""
    return F.bround(col(x), digits)


def null_safe_greatest(*cols: Column) -> Column:
    """``greatest`` that is null when any input is null (plain greatest skips nulls)."""
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | c.isNull()
    return F.when(any_null, F.lit(None)).otherwise(F.greatest(*cols))


def in_range(c: str | Column, lo, hi) -> Column:
    """lo <= c <= hi, both ends included; null never matches."""
    return col(c).between(lo, hi)


def in_day_range(ts: str | Column, start: str | dt.date, end: str | dt.date) -> Column:
    """``ts`` falls on a calendar day from ``start`` to ``end``, whole end day included."""
    start_ts = F.lit(str(start)).cast("date").cast("timestamp_ntz")
    end_ts = F.date_add(F.lit(str(end)).cast("date"), 1).cast("timestamp_ntz")
    return (col(ts) >= start_ts) & (col(ts) < end_ts)


def percent_half_even_1dp(num: str | Column, den: str | Column) -> Column:
    """100 * num / den for integer counts, rounded half-even to one decimal.

    Computed in exact integer arithmetic on 1000 * num / den, so ties such as
    3 / 2000 = 0.15 % round the same on every engine; null when den is 0.
    """
    n = col(num).cast("bigint") * F.lit(1000)
    d = col(den).cast("bigint")
    safe_d = F.when(d == 0, F.lit(1)).otherwise(d)
    r = F.pmod(n, safe_d)
    q = F.try_divide(n - r, safe_d).cast("bigint")
    bump = F.when(F.lit(2) * r > d, F.lit(1)).when((F.lit(2) * r == d) & (F.pmod(q, F.lit(2)) == 1), F.lit(1)).otherwise(F.lit(0))
    return F.when(d.isNull() | (d == 0), F.lit(None).cast("double")).otherwise((q + bump).cast("double") / F.lit(10.0))


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns of ``df``, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
