"""Wall-clock time without a zone.

Every timestamp here is ``timestamp_ntz``. Only zone-free operations are
used on it: casting to text or date, ``hour``/``minute``/``extract`` and
date differences. ``date_format`` and ``timestampdiff`` are avoided because
they pass through the session time zone and shift values that fall in a
daylight-saving gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from turnaround.functions.text import col_of

# A time of day in the form HH:mm:ss from 00:00:00 through 23:59:59.
CLOCK_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_MINUTE = 60 * _MICROS_PER_SECOND
_MICROS_PER_DAY = 86_400 * _MICROS_PER_SECOND
_EPOCH_DAY = "1970-01-01"


def is_valid_clock(text) -> Column:
    """True for a valid ``HH:mm:ss`` text, false for any other text, null for null."""
    return col_of(text).rlike(CLOCK_PATTERN)


def combine_date_time(date, time_text) -> Column:
    """Timestamp of a date at a time-of-day text (``HH:mm:ss`` or ``HH.mm.ss``).

    Null when either part is null or the time is not a valid clock time; a
    null time never turns into midnight and ``24:00:00`` never raises.
    """
    d, t = col_of(date), F.translate(col_of(time_text), ".", ":")
    text = F.concat(d.cast("string"), F.lit(" "), t)
    return F.when(d.isNotNull() & t.rlike(CLOCK_PATTERN), text.try_cast("timestamp_ntz"))


def date_text(ts) -> Column:
    """``yyyy-MM-dd`` of a timestamp."""
    return F.substring(col_of(ts).cast("string"), 1, 10)


def dotted_time(ts) -> Column:
    """``HH.mm.ss`` of a timestamp: 24-hour clock, fraction of a second dropped."""
    return F.translate(F.substring(col_of(ts).cast("string"), 12, 8), ":", ".")


def clock_label(time_text) -> Column:
    """``HH:mm`` from ``HH:mm:ss`` or ``HH.mm.ss``: seconds cut, not rounded."""
    return F.substring(F.translate(col_of(time_text), ".", ":"), 1, 5)


def day_number(day) -> Column:
    """Days since 1970-01-01 of a date or timestamp."""
    return F.datediff(col_of(day).cast("date"), F.lit(_EPOCH_DAY).cast("date")).cast("long")


def second_of_day_micros(ts) -> Column:
    """Microseconds since midnight of a timestamp, fraction included."""
    c = col_of(ts)
    whole = (F.hour(c) * 3600 + F.minute(c) * 60).cast("long") * _MICROS_PER_SECOND
    fraction = (F.extract(F.lit("SECOND"), c) * _MICROS_PER_SECOND).cast("long")
    return whole + fraction


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a wall-clock timestamp."""
    return day_number(ts) * _MICROS_PER_DAY + second_of_day_micros(ts)


def epoch_seconds(ts) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a wall-clock timestamp."""
    c = col_of(ts)
    return day_number(c) * 86_400 + (F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)).cast("long")


def elapsed_minutes(start, end) -> Column:
    """Signed whole minutes from start to end, truncated toward zero.

    80 seconds is 1 minute and -90 seconds is -1 minute. Null when either
    timestamp is null.
    """
    return truncating_div(epoch_micros(end) - epoch_micros(start), _MICROS_PER_MINUTE)


def truncating_div(numerator, denominator: int) -> Column:
    """Integral division truncated toward zero."""
    n = col_of(numerator).cast("long")
    return F.call_function("div", n, F.lit(denominator))


def estimated_minutes(start, end) -> Column:
    """Calendar estimate of the gap in minutes: 30-day months, 365-day years.

    The later timestamp is subtracted from field by field: years, months,
    days and time of day. A negative time of day borrows a day, negative days
    borrow the length of the earlier timestamp's month, negative months
    borrow a year. The result is sign x ((365*years + 30*months + days) *
    1440 + seconds div 60). Equal to the exact minutes for gaps under a
    calendar month.
    """
    s, e = col_of(start), col_of(end)
    later_first = e >= s
    a = F.when(later_first, s).otherwise(e)
    b = F.when(later_first, e).otherwise(s)
    sign = F.when(later_first, F.lit(1)).otherwise(F.lit(-1))

    micros = second_of_day_micros(b) - second_of_day_micros(a)
    days = (F.dayofmonth(b) - F.dayofmonth(a)).cast("long")
    months = (F.month(b) - F.month(a)).cast("long")
    years = (F.year(b) - F.year(a)).cast("long")

    borrow_day = micros < 0
    micros = F.when(borrow_day, micros + _MICROS_PER_DAY).otherwise(micros)
    days = F.when(borrow_day, days - 1).otherwise(days)

    borrow_month = days < 0
    days = F.when(borrow_month, days + F.dayofmonth(F.last_day(a.cast("date")))).otherwise(days)
    months = F.when(borrow_month, months - 1).otherwise(months)

    borrow_year = months < 0
    months = F.when(borrow_year, months + 12).otherwise(months)
    years = F.when(borrow_year, years - 1).otherwise(years)

    total = (years * 365 + months * 30 + days) * 1440 + truncating_div(micros, _MICROS_PER_MINUTE)
    return F.when(s.isNotNull() & e.isNotNull(), (sign * total).cast("long"))


def hhmm_of_seconds(seconds) -> Column:
    """``HH:mm`` of an epoch-seconds value (its time of day), seconds cut."""
    sod = F.pmod(col_of(seconds).cast("long"), F.lit(86_400))
    hh = F.lpad(F.floor(sod / 3600).cast("string"), 2, "0")
    mm = F.lpad(F.floor(F.pmod(sod, F.lit(3600)) / 60).cast("string"), 2, "0")
    return F.when(sod.isNotNull(), F.concat(hh, F.lit(":"), mm))


def mean_clock(seconds) -> Column:
    """Aggregate: ``HH:mm`` of the mean of epoch seconds (null when none).

    Sums whole seconds as integers (a sum of epoch microseconds would
    overflow) and cuts the fraction of the mean.
    """
    s = col_of(seconds).cast("long")
    n = F.count(s)
    return hhmm_of_seconds(F.call_function("div", F.sum(s), F.nullif(n, F.lit(0))))


def twelve_hour_text(ts) -> Column:
    """``yyyy-MM-dd hh:mm AM``: 12-hour clock, two digits, seconds dropped."""
    c = col_of(ts)
    h = F.hour(c)
    h12 = F.lpad(((h + 11) % 12 + 1).cast("string"), 2, "0")
    mm = F.lpad(F.minute(c).cast("string"), 2, "0")
    ampm = F.when(h < 12, F.lit("AM")).otherwise(F.lit("PM"))
    return F.when(c.isNotNull(), F.concat(date_text(c), F.lit(" "), h12, F.lit(":"), mm, F.lit(" "), ampm))
