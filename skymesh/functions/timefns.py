"""Time expressions that do not depend on the session time zone.

Stored instants are UTC.  Days are framed in the configured local zone, a
fixed offset from UTC, so local dates are computed from epoch seconds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The configured local zone is UTC+05:30; hourly steps therefore fall on :30 UTC.
LOCAL_OFFSET_SECONDS = 5 * 3600 + 30 * 60
SECONDS_PER_DAY = 86400
_EPOCH = dt.date(1970, 1, 1)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_day_number(ts, offset_s: int = LOCAL_OFFSET_SECONDS) -> Column:
    """Days since 1970-01-01 of the local date of a UTC instant."""
    return F.floor((F.unix_seconds(_col(ts)) + F.lit(offset_s)) / F.lit(SECONDS_PER_DAY)).cast("int")


def local_date(ts, offset_s: int = LOCAL_OFFSET_SECONDS) -> Column:
    """Local calendar date of a UTC instant (18:30 UTC starts the next day at +05:30)."""
    return F.date_from_unix_date(local_day_number(ts, offset_s))


def local_wall_time(ts, offset_s: int = LOCAL_OFFSET_SECONDS) -> Column:
    """Local wall-clock time of a UTC instant, as a timestamp without zone."""
    micros = F.unix_micros(_col(ts)) + F.lit(offset_s * 1_000_000)
    days = F.floor(micros / F.lit(SECONDS_PER_DAY * 1_000_000)).cast("int")
    rest = micros - days.cast("long") * F.lit(SECONDS_PER_DAY * 1_000_000)
    seconds = rest.cast("decimal(18,0)") / F.lit(1_000_000)
    return (F.date_from_unix_date(days).cast("timestamp_ntz")
            + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)")))


def utc_month(ts) -> Column:
    """First day of the UTC month of an instant; the storage partition of a fact."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(SECONDS_PER_DAY)).cast("int"))
    return F.trunc(day, "month")


def local_midnight_epoch(day: dt.date, offset_s: int = LOCAL_OFFSET_SECONDS) -> int:
    """Epoch seconds of 00:00 local time on ``day``."""
    return (day - _EPOCH).days * SECONDS_PER_DAY - offset_s


def instant(epoch_s: int) -> Column:
    """A timestamp literal; folds to a constant so scans can push it down."""
    return F.timestamp_seconds(F.lit(int(epoch_s)))


def local_day_range(ts, first: dt.date, last: dt.date,
                    offset_s: int = LOCAL_OFFSET_SECONDS) -> Column:
    """True when the local date of ``ts`` lies in ``[first, last]``.

    Expressed as a half-open range of UTC instants so that Parquet scans can
    use it as a pushed filter.
    """
    lo = local_midnight_epoch(first, offset_s)
    hi = local_midnight_epoch(last + dt.timedelta(days=1), offset_s)
    c = _col(ts)
    return (c >= instant(lo)) & (c < instant(hi))


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_utc_datetime(value) -> dt.datetime:
    """Parse an ISO instant; a value without zone is taken as UTC."""
    if isinstance(value, dt.datetime):
        out = value
    else:
        out = dt.datetime.fromisoformat(str(value))
    if out.tzinfo is None:
        out = out.replace(tzinfo=dt.timezone.utc)
    return out


def epoch_of(value) -> int:
    return int(as_utc_datetime(value).timestamp())
