"""Row-level expressions over transaction columns, all JVM-side built-ins.

Every function takes and returns ``Column`` objects so Catalyst can fold them
into one projection inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trans_ts(date: str | Column = "trans_date", time: str | Column = "trans_time") -> Column:
    """Timestamp without time zone from date text, one space and time text.

    ``concat`` (not ``concat_ws``) keeps a NULL part NULL.
    """
    text = F.concat(_col(date), F.lit(" "), _col(time))
    return F.to_timestamp_ntz(text, F.lit(TIMESTAMP_FORMAT))


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 of a ``timestamp_ntz``, independent of the session zone.

    Built from the calendar fields, so no time-zone conversion can shift it.
    """
    ts = _col(ts)
    day = F.to_date(ts)
    days = F.datediff(day, F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(ts).cast("long") * 3600 + F.minute(ts).cast("long") * 60 \
        + F.second(ts).cast("long")


def birth_date(dob: str | Column = "dob") -> Column:
    """Birth date text ``YYYY-MM-DD`` as a date; unreadable text gives NULL."""
    return F.try_to_date(_col(dob), "yyyy-MM-dd")


def age_at(ts: str | Column, dob: str | Column = "dob") -> Column:
    """Completed years from the birth date to the timestamp (a 29 February birthday falls on 1 March).

    Pure calendar arithmetic: the year difference, less one while the
    timestamp's month and day precede the birthday's. No time-zone conversion.
    """
    born = birth_date(dob)
    ts = _col(ts)
    before_birthday = (F.month(ts) * 100 + F.dayofmonth(ts)) < (F.month(born) * 100 + F.dayofmonth(born))
    years = F.year(ts) - F.year(born) - F.when(before_birthday, 1).otherwise(0)
    return years.cast("long")


def hour_of_day(ts: str | Column) -> Column:
    """Hour 0 to 23."""
    return F.hour(_col(ts)).cast("long")


def day_of_week(ts: str | Column) -> Column:
    """Sunday 0 to Saturday 6."""
    return (F.dayofweek(_col(ts)) - 1).cast("long")


def day_name(ts: str | Column) -> Column:
    """Full English weekday name."""
    return F.date_format(_col(ts), "EEEE")


def weekday_index(ts: str | Column) -> Column:
    """Monday 1 to Sunday 7."""
    return (F.weekday(_col(ts)) + 1).cast("int")


def distance_km(lat: str | Column = "lat", long: str | Column = "long",
                merch_lat: str | Column = "merch_lat", merch_long: str | Column = "merch_long") -> Column:
    """Great-circle distance by the spherical law of cosines.

    The cosine is clamped to [-1, 1] so rounding never yields NaN for equal
    points; a NULL coordinate stays NULL (a ``least``/``greatest`` clamp would
    turn NULL into 1).
    """
    p1 = F.radians(_col(lat))
    p2 = F.radians(_col(merch_lat))
    dl = F.radians(_col(merch_long)) - F.radians(_col(long))
    c = F.cos(p1) * F.cos(p2) * F.cos(dl) + F.sin(p1) * F.sin(p2)
    clamped = F.when(c > 1.0, F.lit(1.0)).when(c < -1.0, F.lit(-1.0)).otherwise(c)
    return F.lit(EARTH_RADIUS_KM) * F.acos(clamped)


def log1p_or_zero(x: str | Column) -> Column:
    """``ln(1 + x)`` with a NULL input counted as 0."""
    return F.log1p(F.coalesce(_col(x).cast("double"), F.lit(0.0)))


def zero_filled(x: str | Column) -> Column:
    """A double with NULL and NaN replaced by 0.0, as models see missing values."""
    v = _col(x).cast("double")
    return F.when(v.isNull() | F.isnan(v), F.lit(0.0)).otherwise(v)


def normal_pdf(z: Column) -> Column:
    """Standard normal density."""
    return F.exp(-0.5 * z * z) / F.lit(math.sqrt(2.0 * math.pi))
