"""Column expressions shared by every pipeline: parsing, lead times, flags,
calendar labels, great-circle distance, routes and rounding.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a raw timestamp text; the value must also name a real time.
TIMESTAMP_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
MICROS_PER_DAY = 86_400_000_000
EARTH_RADIUS_KM = 6371.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_parse_timestamp(c: str | Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' text to timestamp_ntz; anything else becomes null."""
    text = _col(c)
    return F.when(text.rlike(TIMESTAMP_SHAPE), text.try_cast("timestamp_ntz"))


def parse_timestamp_strict(name: str, c: str | Column | None = None) -> Column:
    """As ``try_parse_timestamp``, but a non-null text that does not parse fails
    the job with an error naming the column and the value."""
    text = _col(c if c is not None else name)
    parsed = try_parse_timestamp(text)
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unparseable timestamp in column {name}: "), text)),
    ).otherwise(parsed)


def whole_days(start: str | Column, end: str | Column) -> Column:
    """Elapsed days from ``start`` to ``end``, floored (two hours back is -1)."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")


def late_flag(delay: str | Column) -> Column:
    """A row is late when its delay is positive; a missing delay is not late."""
    return F.coalesce(_col(delay) > 0, F.lit(False))


def bad_review_flag(score: str | Column, max_score: int = 2) -> Column:
    """Review score at most ``max_score``; a missing score is not bad."""
    return F.coalesce(_col(score) <= max_score, F.lit(False))


def quarter_label(ts: str | Column) -> Column:
    """Quarter like '2017Q4'."""
    return F.date_format(_col(ts), "yyyy'Q'Q")


def quarter_label_dashed(ts: str | Column) -> Column:
    """Quarter like 'Q4-2017', as used in the BI extracts."""
    return F.date_format(_col(ts), "'Q'Q-yyyy")


def month_label(ts: str | Column) -> Column:
    """Month like '2017-11'."""
    return F.date_format(_col(ts), "yyyy-MM")


def haversine_km(lat1: str | Column, lng1: str | Column,
                 lat2: str | Column, lng2: str | Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km; null if any
    coordinate is null.  The haversine term is clamped to 1 for antipodes."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = p2 - p1
    dlng = F.radians(_col(lng2)) - F.radians(_col(lng1))
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    h = F.when(h > 1, F.lit(1.0)).otherwise(h)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(h))


def route(seller_state: str | Column, customer_state: str | Column,
          arrow: str = " -> ") -> Column:
    """'<seller state><arrow><customer state>'; null when either state is null."""
    return F.concat(_col(seller_state), F.lit(arrow), _col(customer_state))


def round_half_even(x: str | Column, places: int = 2) -> Column:
    """Scale, round half to even, unscale: the rounding of the published rates."""
    scale = float(10 ** places)
    return F.rint(_col(x) * scale) / scale


def pct(num: str | Column, den: str | Column) -> Column:
    """num / den * 100, null when den is 0 or null."""
    return F.try_divide(_col(num).cast("double"), _col(den)) * 100


def delivery_status(is_late: str | Column) -> Column:
    return F.when(_col(is_late), F.lit("Late")).otherwise(F.lit("On Time"))


def review_tier(score: str | Column) -> Column:
    """BI label: one-star rows are '1-2 Star (Bad)', everything else good."""
    return F.when(_col(score) == 1, F.lit("1-2 Star (Bad)")).otherwise(F.lit("3-5 Star (Good)"))


def risk_label(late_rate_pct: str | Column, threshold: float = 13.0) -> Column:
    return F.when(_col(late_rate_pct) > threshold, F.lit("High Risk")).otherwise(F.lit("Normal"))


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))
