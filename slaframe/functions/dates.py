"""Date-cell parsing without time zones.

Each cell is brought into the form year-month-day, if it has one of the accepted
layouts, and cast; the cast returns null for impossible fields (31 February, month 0,
hour 24).  Nothing here depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slaframe.config import NULL_TOKENS
from slaframe.functions.text import trim_ws

# Accepted layouts.  Most cells are day first with all digits, and can be cut by position.
ISO = r"^\d{4}-\d\d-\d\d(?: \d\d:\d\d(?::\d\d)?)?$"
DAY_FIRST = r"^(\d\d?)/(\d\d?)/(\d{4})((?: \d\d?:\d\d(?::\d\d)?)?)$"
DAY_FIRST_PADDED = r"^\d\d/\d\d/\d{4} \d\d:\d\d(?::\d\d)?$"
# Spreadsheet day serial: days since 1899-12-30 00:00, with an optional fraction.
SERIAL = r"^\d+(?:\.\d+)?$"
SERIAL_EPOCH = "1899-12-30 00:00:00"
# Serial of 9999-12-31, the last day a timestamp can hold.
MAX_SERIAL = 2958466.0


def date_cell_text(cell: Column) -> Column:
    """Trimmed date text, or null when the cell is missing (null, empty, 'NA')."""
    t = trim_ws(cell)
    return F.when(t.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(t)


def _year_first(t: Column) -> Column:
    """A text in an accepted layout with its year first; other texts are null."""
    part = lambda place, length: F.substring(t, place, length)
    cut = F.concat(part(7, 4), F.lit("-"), part(4, 2), F.lit("-"), part(1, 2), part(11, 9))
    return (
        F.when(t.rlike(DAY_FIRST_PADDED), cut)
        .when(t.rlike(ISO), t)
        .when(t.rlike(DAY_FIRST), F.regexp_replace(t, DAY_FIRST, "$3-$2-$1$4"))
    )


def parse_date_cells(cells: list[Column], allow_serial: Column | bool = False) -> Column:
    """Array of ``timestamp_ntz``, one for each date cell; see :func:`parse_ticket_timestamp`.

    All cells go through one expression.  A copy of it for each would make generated code too long for the
    JVM to compile, and every record would be treated many times slower.
    """
    serial_ok = allow_serial if isinstance(allow_serial, Column) else F.lit(bool(allow_serial))

    def parse(t: Column) -> Column:
        days = t.try_cast("double")
        seconds = F.round(days * F.lit(86400.0)).try_cast("long")
        from_serial = F.timestamp_add("SECOND", seconds, F.lit(SERIAL_EPOCH).cast("timestamp_ntz"))
        is_serial = serial_ok & t.rlike(SERIAL) & (days < F.lit(MAX_SERIAL))
        return F.when(is_serial, from_serial).otherwise(_year_first(t).try_cast("timestamp_ntz"))

    return F.transform(F.transform(F.array(*cells), trim_ws), parse)


def parse_ticket_timestamp(cell: Column, allow_serial: Column | bool = False) -> Column:
    """Parse one date cell into ``timestamp_ntz``; null when missing or unparseable.

    Fields must form a real date and time ('31/02/2025 10:00' fails).  The text
    is read as wall-clock time, so the session time zone and its daylight-saving
    gaps never move a ticket.  ``allow_serial`` (a boolean column or constant) also accepts
    spreadsheet day serials, rounded to the nearest second; only workbook
    files carry them.
    """
    return F.get(parse_date_cells([cell], allow_serial), F.lit(0))


def hours_between(start: Column, end: Column) -> Column:
    """Fractional wall-clock hours from ``start`` to ``end``; null if either is null."""
    return F.timestamp_diff("SECOND", start, end).cast("double") / F.lit(3600.0)
