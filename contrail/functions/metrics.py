"""Report measures computed in exact integer arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from contrail.config import ON_TIME_THRESHOLD_MINUTES


def on_time(delay: Column, cancelled: Column, threshold: int = ON_TIME_THRESHOLD_MINUTES) -> Column:
    """A flight is on time when its delay is at most the threshold and it was not cancelled."""
    return (delay <= threshold) & ~cancelled


def exact_ratio(numerator: Column, denominator: Column, scale_by: int = 1) -> Column:
    """numerator * scale_by / denominator rounded half away from zero to 2 places, as DECIMAL(20,2).

    Integer inputs only.  The rounding is done on whole hundredths with integer
    division, so no intermediate binary or truncated-decimal value can tip a tie.
    NULL when the denominator is 0 or NULL.
    """
    num = numerator.cast("long")
    den = denominator.cast("long")
    twice = F.abs(num) * F.lit(200 * scale_by) + den
    step = den * 2
    # floor(twice / step), computed on an exact multiple of step
    whole = ((twice - twice % step).cast("decimal(38,0)") / step.cast("decimal(38,0)")).cast("long")
    cents = F.when(den > 0, F.signum(num).cast("long") * whole)
    return (cents.cast("decimal(20,0)") / F.lit(100)).cast("decimal(20,2)")


def mean_2dp(values: Column) -> Column:
    """Exact mean of an integer column (NULLs ignored), rounded half away from zero to 2 places."""
    return exact_ratio(F.sum(values.cast("long")), F.count(values))


def on_time_rate_pct(delay: Column, cancelled: Column) -> Column:
    """Percent of all rows that are on time, rounded half away from zero to 2 places."""
    return exact_ratio(F.count_if(on_time(delay, cancelled)), F.count(F.lit(1)), 100)
