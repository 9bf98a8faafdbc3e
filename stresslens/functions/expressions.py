"""Column helpers shared by every job.

Money is summed as integer cents and scores are averaged as integer units of
1e-4, so results do not depend on the order in which Spark adds partial sums.
Rounding is half away from zero on the scaled value: ``round(x * 10^n) / 10^n``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stresslens import config as C

SCORE_SCALE = 10_000.0


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(x, decimals: int = 4) -> Column:
    """Round half away from zero at ``decimals`` places, applied to the scaled value."""
    scale = float(10 ** decimals)
    return F.round(col(x) * F.lit(scale), 0) / F.lit(scale)


def safe_ratio(num, den, decimals: int | None = 4) -> Column:
    """num / den, NULL when den is 0 or either side is NULL; optionally rounded."""
    q = F.try_divide(col(num).cast("double"), col(den).cast("double"))
    return q if decimals is None else round_half_up(q, decimals)


def cents(amount="amount") -> Column:
    """Dollar amount as an exact integer number of cents (NULL stays NULL)."""
    return F.round(col(amount) * F.lit(100.0), 0).cast("long")


def dollars(cents_col) -> Column:
    """Integer cents back to dollars, divided once."""
    return col(cents_col) / F.lit(100.0)


def score_units(score) -> Column:
    """A 4-decimal score as an exact integer count of 1e-4 units."""
    return F.round(col(score) * F.lit(SCORE_SCALE), 0).cast("long")


def units_mean_r4(units_sum, units_count) -> Column:
    """Mean of 4-decimal values, rounded to 4 decimals, from integer unit totals."""
    return F.round(F.try_divide(col(units_sum).cast("double"), col(units_count).cast("double")), 0) / F.lit(SCORE_SCALE)


def mean_r4(value) -> Column:
    """Aggregate: mean of non-NULL 4-decimal values rounded to 4 (NULL if none)."""
    u = score_units(value)
    return units_mean_r4(F.sum(u), F.count(u))


def exact_stddev(n, s, q) -> Column:
    """Sample deviation from integer count, sum and sum of squares; NULL below two values."""
    d = "decimal(38,0)"
    num = (col(n).cast(d) * col(q).cast(d) - col(s).cast(d) * col(s).cast(d)).cast("double")
    den = (col(n) * (col(n) - F.lit(1))).cast("double")
    return F.when(col(n) >= 2, F.sqrt(num / den))


def stddev_units_r4(values) -> Column:
    """Aggregate: sample deviation of 4-decimal values, rounded to 4 decimals."""
    u = score_units(values).cast("decimal(38,0)")
    return F.round(exact_stddev(F.count(u), F.sum(u), F.sum(u * u)), 0) / F.lit(SCORE_SCALE)


def pct_r2(part, whole) -> Column:
    """100 * part / whole rounded to 2 decimals, NULL when whole is 0."""
    return round_half_up(F.try_divide(F.lit(100.0) * col(part).cast("double"), col(whole).cast("double")), 2)


def cap(x) -> Column:
    """min(1, x); NULL only if x is NULL."""
    return F.least(F.lit(1.0), col(x))


def stress_band(score, cuts=C.BAND_CUTS) -> Column:
    """Band of a rounded score; NULL scores fall into the lowest band."""
    expr = None
    for band, lo in cuts:
        cond = col(score) >= F.lit(lo)
        expr = F.when(cond, F.lit(band)) if expr is None else expr.when(cond, F.lit(band))
    return expr.otherwise(F.lit(C.LOW_BAND))


def is_at_risk(band="stress_band") -> Column:
    return col(band).isin(*C.AT_RISK_BANDS)


def count_if(cond) -> Column:
    """Count rows where ``cond`` is true (NULL counts as false); 0 when none."""
    return F.count(F.when(cond, F.lit(1)))


def first_of_month(d) -> Column:
    return F.trunc(col(d), "month")


def monday_of_week(d) -> Column:
    return F.trunc(col(d), "week")


def day_of_week_sunday0(d) -> Column:
    """0 for Sunday through 6 for Saturday."""
    return (F.dayofweek(col(d)) - F.lit(1)).cast("int")


def utc_midnight(date: str) -> Column:
    """The moment a day starts in UTC, whatever the session's time zone."""
    return F.timestamp_micros(F.unix_date(F.col(date)).cast("long") * 86_400_000_000)
