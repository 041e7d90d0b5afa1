"""Time helpers that never depend on the session time zone.

Three meanings of time appear: an instant (``TimestampType``), the UTC clock
of an instant and a local clock (both ``TimestampNTZType``), and a local
calendar day (``DateType``). Conversions add epoch microseconds to the
zone-less epoch (integer arithmetic on a zone-less timestamp), so the session
zone plays no part.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_CLOCK_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_CLOCK_WITH_OFFSET_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _after_epoch(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, _epoch_ntz())


def utc_clock(instant) -> Column:
    """The wall-clock reading of an instant at UTC, as a zone-less timestamp."""
    return _after_epoch(F.unix_micros(_col(instant)))


def local_clock(instant, offset_seconds) -> Column:
    """The local clock of an instant at a fixed UTC offset in seconds (zone-less)."""
    micros = F.unix_micros(_col(instant)) + _col(offset_seconds).cast("long") * F.lit(1000000)
    return _after_epoch(micros)


def parse_utc_text(text, allow_missing_offset: bool = False) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' followed by '+HH:MM' / '-HH:MM' as that instant.

    With ``allow_missing_offset`` a bare clock is read on the UTC clock. Text of
    any other shape gives null, never an error.
    """
    t = _col(text)
    # The text carries its offset, so the cast does not consult the session zone.
    with_offset = F.when(t.rlike(_CLOCK_WITH_OFFSET_TEXT), t.try_cast("timestamp"))
    if not allow_missing_offset:
        return with_offset
    bare = F.when(t.rlike(_CLOCK_TEXT), F.concat(t, F.lit("+00:00")).try_cast("timestamp"))
    return F.coalesce(with_offset, bare)


def parse_utc_wire_text(text) -> Column:
    """Parse the wire form 'yyyy-MM-dd HH:mm:ss+00:00' as an instant; other text gives null."""
    t = _col(text)
    return F.when(t.endswith("+00:00"), parse_utc_text(t))


def parse_local_text(text) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' as a zone-less local clock; other text gives null."""
    t = _col(text)
    return F.when(t.rlike(_CLOCK_TEXT), t.try_cast("timestamp_ntz"))


def format_clock(clock) -> Column:
    """A zone-less timestamp as 'yyyy-MM-dd HH:mm:ss' (fractions of a second dropped).

    The text comes from casting the zone-less value itself; formatting
    functions would first convert it through the session zone and shift
    clocks that fall in a daylight-saving gap there.
    """
    return F.substring(_col(clock).cast("string"), 1, 19)


def format_utc_text(instant) -> Column:
    """An instant as 'yyyy-MM-dd HH:mm:ss+00:00' (its UTC clock)."""
    return F.concat(format_clock(utc_clock(instant)), F.lit("+00:00"))


def local_date(clock) -> Column:
    """The calendar day of a local clock."""
    return F.to_date(_col(clock))


def axis_length(start, end, step) -> Column:
    """Number of points start + i*step strictly below end (0 for an empty or inverted axis).

    An axis too long to count in 32 bits gives null, so its response is set
    aside as malformed instead of failing the job.
    """
    s, e, st = _col(start), _col(end), _col(step)
    n = F.ceil((e.cast("double") - s.cast("double")) / st.cast("double"))
    return F.when((e > s) & (st > 0), n.try_cast("int")).otherwise(F.lit(0))


def time_axis(start, end, step) -> Column:
    """The half-open axis [start, end) in epoch seconds with ``step`` as instants."""
    s, e, st = _col(start), _col(end), _col(step)
    n = axis_length(s, e, st)
    seconds = F.transform(F.sequence(F.lit(0), n - F.lit(1)), lambda i: s + i.cast("long") * st)
    return F.when(n > 0, F.transform(seconds, lambda x: F.timestamp_seconds(x))).otherwise(
        F.array().cast("array<timestamp>")
    )
