"""Business measures as column expressions."""

from __future__ import annotations

from math import log10

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delivery class labels shared by both lateness rules.
DELAYED = "Delayed"
ON_TIME = "On-Time or Early"
IN_TRANSIT = "In Transit"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_revenue(price: Column | str = "price", freight: Column | str = "freight_value") -> Column:
    """Price plus freight of one item; NULL when either side is NULL."""
    return _col(price) + _col(freight)


def recency_days(as_of: Column | str, ts: Column | str) -> Column:
    """Whole calendar days from the date of ``ts`` to the date of ``as_of``.

    Times of day are ignored, so 23:59 to 00:01 the next day is one day.
    """
    return F.datediff(F.to_date(_col(as_of)), F.to_date(_col(ts)))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from one zone-less timestamp to another, whatever the session's time zone; fractions are cut off."""
    return (_col(end) - _col(start)).cast("interval second").cast("bigint")


def delay_days(delivered: Column | str, estimated: Column | str) -> Column:
    """Delivered minus estimated, floored to whole days (+12 h is 0, -12 h is -1)."""
    d, e = _col(delivered), _col(estimated)
    # Dates and intervals ignore the session's time zone, unlike a difference in microseconds.
    days = F.datediff(F.to_date(d), F.to_date(e))
    return (days - F.when(e + F.make_dt_interval(days=days) > d, 1).otherwise(0)).cast("bigint")


def delivery_timeliness(delay: Column | str) -> Column:
    """Full-day rule: ``Delayed`` when the delay exceeds 0 days, else on time.

    Undelivered orders (NULL delay) count as on time.
    """
    return F.when(_col(delay) > 0, F.lit(DELAYED)).otherwise(F.lit(ON_TIME))


def delivery_timeline(delivered: Column | str, estimated: Column | str) -> Column:
    """Any-lateness rule with a third class for orders not yet delivered."""
    d, e = _col(delivered), _col(estimated)
    return (
        F.when(d.isNull() | e.isNull(), F.lit(IN_TRANSIT))
        .when(d > e, F.lit(DELAYED))
        .otherwise(F.lit(ON_TIME))
    )


def rfm_segment(r: Column | str, f: Column | str, m: Column | str) -> Column:
    """Three scores as digits in recency, frequency, monetary order ('114')."""
    return F.concat(_col(r).cast("string"), _col(f).cast("string"), _col(m).cast("string"))


def money_label(amount: Column | str, scale: int = 1, suffix: str = "") -> Column:
    """Dollar label: amount / scale rounded half up to cents with separators.

    ``money_label(x, 1_000_000, 'M')`` turns 15,843,210.50 into ``'$15.84M'``.
    ``scale`` is a power of ten. Negative amounts show in parentheses without sign; NULL stays NULL.
    """
    # Rounded once, before the division, whose own rounding could carry a digit up.
    rounded = F.round(_col(amount), 2 - round(log10(scale)))
    rounded = F.round(rounded / F.lit(scale), 2) if scale != 1 else rounded
    body = F.concat(F.lit("$"), F.format_number(F.abs(rounded), 2), F.lit(suffix))
    return F.when(rounded < 0, F.concat(F.lit("("), body, F.lit(")"))).otherwise(body)


def count_label(n: Column | str) -> Column:
    """Whole number with comma thousands separators ('98,666')."""
    return F.format_number(_col(n), 0)
