"""Column expressions shared by the operators.

Everything here returns a ``Column`` made of Spark built-ins, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(c: str | Column) -> Column:
    """Round half away from zero to two decimals; never returns -0.0.

    The value is first taken to twelve decimals, so that a quotient that falls on a
    tie, such as -41 / 40, rounds as the exact fraction does and not as its nearest double.
    """
    return F.round(col(c).try_cast("decimal(38,12)"), 2).cast("double") + F.lit(0.0)


def round_amount(c: str | Column) -> Column:
    """Round a computed amount to two decimals by its binary value, half away from zero; never returns -0.0."""
    return F.round(col(c) * F.lit(100.0)) / F.lit(100.0) + F.lit(0.0)


def delay_days(actual: str = "actual_delivery_date", promised: str = "promised_delivery_date") -> Column:
    """Signed delivery delay in days; negative when early, NULL in transit."""
    return F.datediff(F.col(actual), F.col(promised))


def on_time(actual: str = "actual_delivery_date", promised: str = "promised_delivery_date") -> Column:
    """True when delivered on or before the promised date, NULL in transit."""
    return F.col(actual) <= F.col(promised)


def status_label(flag: Column) -> Column:
    """'On-Time' / 'Late' label for an on-time flag; NULL stays NULL."""
    return F.when(flag, F.lit("On-Time")).when(~flag, F.lit("Late"))


def month_label(d: str | Column = "order_date") -> Column:
    """Calendar month of a date as yyyy-MM."""
    return F.date_format(col(d), "yyyy-MM")


def quarter_label(d: str | Column = "order_date") -> Column:
    """Calendar quarter of a date as yyyy-Qn."""
    return F.concat(F.year(col(d)).cast("string"), F.lit("-Q"), F.quarter(col(d)).cast("string"))


def month_number(d: str | Column) -> Column:
    return F.year(col(d)) * 12 + F.month(col(d)) - 1


def month_index(d: str | Column = "order_date", anchor: str = "2024-10") -> Column:
    """Whole calendar months from the anchor month (yyyy-MM) to the month of ``d``."""
    year, month = (int(x) for x in anchor.split("-"))
    return (month_number(d) - F.lit(year * 12 + month - 1)).cast("int")


def pct(num: str | Column, den: str | Column) -> Column:
    """num / den * 100; NULL when den is 0 or either side is NULL."""
    return F.try_divide(col(num), col(den)) * F.lit(100.0)


def nan_to_null(c: str | Column) -> Column:
    return F.nanvl(col(c), F.lit(None).cast("double"))


def hash_uniform(seed: int, tag: str, *keys: str | Column) -> Column:
    """Uniform double in [0, 1) fixed by (seed, tag, keys).

    It is a function of the row's values only, so it does not depend on how the
    data is partitioned; different tags give independent streams.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit(tag), *[col(k) for k in keys])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def hash_uniform_open(seed: int, tag: str, *keys: str | Column) -> Column:
    """Uniform double in (0, 1], safe under ``log``."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(tag), *[col(k) for k in keys])
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(1.0)) / F.lit(float(1 << 53))


def money_mean2(c: str | Column) -> Column:
    """Mean of a money column rounded half away from zero to cents, computed exactly.

    Values are summed as DECIMAL(38, 6), so the result does not depend on the
    order in which partitions are added up, and a mean that falls exactly on a
    half cent rounds the same way every time.
    """
    return F.round(F.avg(col(c).cast("decimal(38,6)")), 2).cast("double") + F.lit(0.0)
