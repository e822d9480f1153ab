"""Money, ratio, calendar and distance expressions used by the reports.

Money stays decimal end to end, so sums are exact and ``round`` is half up;
ratios are computed in decimal and cast to double only on output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
#: Kilometres per degree of latitude, as in the equirectangular distance.
KM_PER_DEGREE = 111.32


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def gross(price="price", freight="freight_value") -> Column:
    """Item price plus freight; null if either is null."""
    return _col(price) + _col(freight)


def round_half_up(c, scale: int = 2) -> Column:
    """Round half up to ``scale`` decimals and return a double."""
    return F.round(_col(c), scale).cast("double")


def ratio(num, den, scale: int = 2) -> Column:
    """num ÷ den, half up to ``scale`` decimals; null when den is 0 or null.

    The quotient is never cut before it is rounded: half up is the whole-number
    division (2 · num · 10^scale + den) ÷ (2 · den) on magnitudes.
    """
    num, den = _col(num).cast("decimal(30,2)"), F.nullif(_col(den).cast("decimal(30,2)"), F.lit(0))
    steps = (F.abs(num) * F.lit(2 * 10**scale).cast("decimal(7,0)") + F.abs(den)).cast("decimal(38,2)")
    whole = F.call_function("div", steps, (F.abs(den) * F.lit(2)).cast("decimal(38,2)"))
    return F.signum(num.cast("double")) * F.signum(den.cast("double")) * whole.cast("double") / F.lit(float(10**scale))


def pct(part, whole, scale: int = 2) -> Column:
    """100 × part ÷ whole, half up to ``scale`` decimals; null when whole is 0 or null."""
    return ratio(_col(part).cast("decimal(28,2)") * F.lit(100), whole, scale)


def mean(c, scale: int = 2) -> Column:
    """Aggregate: mean of whole numbers or money, half up to ``scale`` decimals."""
    c = _col(c).cast("decimal(18,2)")
    return ratio(F.sum(c), F.count(c), scale)


def seconds_of_day(ts) -> Column:
    ts = _col(ts)
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end`` for zone-less times, computed from
    calendar fields so no session time zone or daylight saving applies."""
    start, end = _col(start), _col(end)
    days = F.datediff(F.to_date(end), F.to_date(start)).cast("long")
    return days * SECONDS_PER_DAY + (seconds_of_day(end) - seconds_of_day(start))


def days_between(start, end) -> Column:
    """Calendar days from ``start``'s date to ``end``'s date, ignoring time of day."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def mean_days(seconds_col) -> Column:
    """Aggregate: mean of whole seconds expressed in days, exact, half up to 2 dp."""
    s = _col(seconds_col)
    return ratio(F.sum(s), F.count(s) * SECONDS_PER_DAY)


def month_label(ts) -> Column:
    """English month and year such as 'Jan-2018'."""
    return F.date_format(_col(ts), "MMM-yyyy")


def year_month(ts) -> Column:
    """'YYYY-MM' of a time."""
    return F.date_format(_col(ts), "yyyy-MM")


def quarter_label(ts) -> Column:
    """Calendar quarter such as '2017-Q4'; null for a null time."""
    ts = _col(ts)
    return F.concat(F.year(ts).cast("string"), F.lit("-Q"), F.quarter(ts).cast("string"))


def quarter_index(ts) -> Column:
    """4 × year + quarter − 1: consecutive quarters differ by one."""
    ts = _col(ts)
    return F.year(ts) * 4 + F.quarter(ts) - 1


def month_index(ts) -> Column:
    """12 × year + month − 1: consecutive months differ by one."""
    ts = _col(ts)
    return F.year(ts) * 12 + F.month(ts) - 1


def equirectangular_km(lat1, lng1, lat2, lng2) -> Column:
    """Distance in km on the equirectangular approximation, coordinates in degrees,
    longitude not wrapped."""
    lat1, lng1, lat2, lng2 = map(_col, (lat1, lng1, lat2, lng2))
    dlat = lat1 - lat2
    dlng = F.cos(F.radians((lat1 + lat2) / 2)) * (lng1 - lng2)
    return F.lit(KM_PER_DEGREE) * F.sqrt(dlat * dlat + dlng * dlng)
