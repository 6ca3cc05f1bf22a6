"""Column expressions for draw data.

All of these are built from Spark's own functions, so they run inside
whole-stage code generation on the executors; none calls back into Python.
Spark runs with ANSI mode on, so parsing uses the ``try_`` forms and list
access uses ``get``: bad input gives NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from drawstats.schema import NULL_TEXT

# One or more ASCII digits and nothing else; \z so a trailing newline fails.
_DIGITS = r"\A[0-9]+\z"
# Day and month of one or two digits, four-digit year, '-' separators.
_WIRE_DATE = r"\A[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_number(c: str | Column) -> Column:
    """Keep text made only of ASCII digits; anything else becomes NULL.

    No trimming and no width check: ``' 123'``, ``'null'``, ``'...'`` and
    non-ASCII numerals all become NULL, ``'00007'`` stays as it is.
    """
    c = _col(c)
    return F.when(c.rlike(_DIGITS), c)


def parse_wire_date(c: str | Column) -> Column:
    """Parse ``d-M-yyyy`` wire text into a date; NULL when not a real date.

    ``'5-7-2022'`` and ``'05-07-2022'`` parse, ISO text, ``'31-02-2024'`` and
    header lines do not.
    """
    c = _col(c)
    return F.when(c.rlike(_WIRE_DATE), F.try_to_date(c, "d-M-yyyy"))


def date_token(c: str | Column) -> Column:
    """The text after the last space of a date heading such as ``'Thứ ba ngày 5-3-2024'``."""
    return F.substring_index(_col(c), " ", -1)


def unpack_tier(c: str | Column) -> Column:
    """Split a wire tier field on single spaces and clean each number.

    A NULL field gives a NULL array.
    """
    return F.transform(F.split(_col(c), " "), clean_number)


def pack_tier(c: str | Column) -> Column:
    """Join a tier's numbers with single spaces, NULL slots as the text ``null``.

    A NULL array stays NULL.
    """
    return F.array_join(_col(c), " ", NULL_TEXT)


def ending(c: str | Column, width: int) -> Column:
    """Last ``width`` characters of a number; shorter text comes back whole."""
    return F.right(_col(c), F.lit(width))


def number_value(c: str | Column) -> Column:
    """Integer value of a digit string, NULL when it is not one."""
    return _col(c).try_cast("decimal(38,0)")


def tie_key(c: str | Column, ties: str = "text") -> Column:
    """Tie-break key for rankings of equal counts.

    ``text`` (the default): the integer value written without leading zeros,
    compared as text, so ``'9' > '80' > '100'``.  ``numeric``: the value itself.
    """
    value = number_value(c)
    if ties == "text":
        return value.cast("string")
    if ties == "numeric":
        return value
    raise ValueError(f"ties must be 'text' or 'numeric', not {ties!r}")


def is_odd(c: str | Column) -> Column:
    """True for an odd ending, False for even (``'00'`` is even), NULL when not numeric."""
    return (number_value(c) % 2) == 1


def pad_number(c: str | Column, width: int) -> Column:
    """Integer value written with at least ``width`` digits (``'7'`` gives ``'07'``).

    Longer values are kept whole, unlike ``lpad``, which would cut them.
    NULL stays NULL.
    """
    value = _col(c).try_cast("bigint")
    return F.when(value.isNotNull(), F.format_string(f"%0{width}d", value))


DATE_STYLES = {"wire": "dd-MM-yyyy", "iso": "yyyy-MM-dd", "display": "dd/MM/yyyy"}


def format_date(c: str | Column, style: str = "wire") -> Column:
    """Write a date in the wire (``dd-MM-yyyy``), ISO or display (``dd/MM/yyyy``) form."""
    return F.date_format(_col(c), DATE_STYLES.get(style, style))


def time_of_day_micros(ts: str | Column) -> Column:
    """Microseconds since midnight of a wall-clock timestamp."""
    ts = _col(ts)
    whole = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    return whole.cast("bigint") * 1_000_000 + F.date_format(ts, "SSSSSS").cast("bigint")


def clock_micros(c: str | Column) -> Column:
    """Microseconds since midnight of ``'HH:mm:ss'`` text; NULL when malformed."""
    c = _col(c)
    parts = F.split(c, ":")
    h, m, s = (F.get(parts, i).try_cast("int") for i in range(3))
    valid = c.rlike(r"\A[0-9]{1,2}:[0-9]{2}:[0-9]{2}\z") & (h < 24) & (m < 60) & (s < 60)
    return F.when(valid, (h * 3600 + m * 60 + s).cast("bigint") * 1_000_000)


def days_before(c: str | Column, days: int | Column) -> Column:
    """The date ``days`` days before; a year of a backfill horizon is 365 days."""
    return F.date_sub(_col(c), days if isinstance(days, Column) else F.lit(days))


def last_draw_day(ts: str | Column, cutoff: str | Column, tz: str | None = None) -> Column:
    """Newest draw day available at wall-clock time ``ts``.

    The day of ``ts`` when its time of day is at or after ``cutoff``
    (``'HH:mm:ss'``, a literal or a column), otherwise the day before.  The
    cutoff is exact to the microsecond.  ``ts`` is taken as local wall-clock
    time; when ``tz`` is given, an instant (``TIMESTAMP``) is first converted
    to the wall clock of that zone.  NULL when the cutoff is NULL or malformed.
    """
    ts = _col(ts)
    if tz:
        # An instant's session-zone wall clock, moved to the wall clock of tz.
        ts = F.convert_timezone(None, F.lit(tz), ts.cast("timestamp").cast("timestamp_ntz"))
    cut = clock_micros(F.lit(cutoff) if isinstance(cutoff, str) and ":" in cutoff else _col(cutoff))
    day = F.to_date(ts)
    return (F.when(cut.isNull(), F.lit(None).cast("date"))
            .when(time_of_day_micros(ts) >= cut, day)
            .otherwise(F.date_sub(day, 1)))


def local_instant(ts: str | Column, zone: str | Column) -> Column:
    """The instant at which clocks in ``zone`` show the wall-clock time ``ts``, whatever the session's zone."""
    utc = F.convert_timezone(_col(zone), F.lit("UTC"), _col(ts))
    return F.timestamp_micros(F.unix_date(F.to_date(utc)).cast("bigint") * 86_400_000_000 + time_of_day_micros(utc))


def percent_label(c: str | Column) -> Column:
    """A share as display text with two decimals and a percent sign, such as ``'49.75%'``.

    Rounds half to even on the shortest decimal text of the value, so 2.675
    gives ``'2.68'`` and 3.125 gives ``'3.12'``.
    """
    return F.format_string("%.2f%%", F.bround(_col(c), 2))


def slot_id(tier: int, slot: int) -> str:
    """Element id of a result cell: ``rs_<tier>_<slot>``, both from zero."""
    return f"rs_{tier}_{slot}"


def utc_day_number(ts: str | Column) -> Column:
    """Days since 1970-01-01 of an instant's UTC calendar date, independent of the session zone."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int")
