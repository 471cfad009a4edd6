"""Parsing of the export's text timestamps.

The export writes times as ``yyyy-MM-dd HH:mm:ss`` without a zone.  The strict parser
accepts exactly that layout (no surrounding spaces) when it names a real calendar
date-time and yields NULL for anything else; it never fails a job, also under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXPORT_LAYOUT = "yyyy-MM-dd HH:mm:ss"
_EXPORT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_export_layout(col: Column | str) -> Column:
    """True when the text has the exact export layout (shape only, not calendar validity)."""
    c = _col(col)
    return is_length(c, 19) & c.rlike(_EXPORT_PATTERN)


def is_length(c: Column, n: int) -> Column:
    return F.length(c) == F.lit(n)


def parse_export_timestamp(col: Column | str) -> Column:
    """Text in the export layout to ``timestamp_ntz``; NULL for missing, malformed or impossible times."""
    c = _col(col)
    return F.when(is_export_layout(c), c.try_cast("timestamp_ntz"))


def timestamp_flag(col: Column | str) -> Column:
    """'ok' when the value parses, 'missing' when NULL, 'malformed' otherwise."""
    c = _col(col)
    return (F.when(c.isNull(), F.lit("missing"))
            .when(parse_export_timestamp(c).isNotNull(), F.lit("ok"))
            .otherwise(F.lit("malformed")))


def _second_of_day(c: Column) -> Column:
    return F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def floor_days_between(start: Column | str, end: Column | str) -> Column:
    """Whole elapsed days from ``start`` to ``end``, floored: 23 hours is 0, minus 5 hours is -1.

    Computed from calendar fields of the zone-less times (day difference plus
    second-of-day difference), so the result never depends on the session time zone.
    """
    s, e = _col(start), _col(end)
    seconds = F.datediff(F.to_date(e), F.to_date(s)).cast("bigint") * 86400 + (_second_of_day(e) - _second_of_day(s))
    return F.floor(seconds / F.lit(86400)).cast("bigint")


# Layout families accepted by the lenient parser, tried in order, as regular expressions
# whose groups are year, month, day, hour, minute, second (time parts optional):
# ISO dates with a space or 'T' (optional fraction and zone designator, ignored),
# day-first slashed dates as the shop's locale writes them, and year-first slashes.
LENIENT_LAYOUTS = [
    (r"^(\d{4})-(\d{1,2})-(\d{1,2})(?:[T ](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d+)?)?)?(?:Z|[+-]\d{2}:?\d{2})?$",
     (1, 2, 3, 4, 5, 6)),
    (r"^(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$", (3, 2, 1, 4, 5, 6)),
    (r"^(\d{4})/(\d{1,2})/(\d{1,2})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$", (1, 2, 3, 4, 5, 6)),
]


def _from_fields(text: Column, pattern: str, groups: tuple[int, ...]) -> Column:
    def part(g: int, default: int | None = None) -> Column:
        value = F.regexp_extract(text, pattern, g).try_cast("int")
        return value if default is None else F.coalesce(value, F.lit(default))

    y, mo, d, h, mi, sec = groups
    built = F.try_make_timestamp_ntz(part(y), part(mo), part(d), part(h, 0), part(mi, 0), part(sec, 0))
    return F.when(text.rlike(pattern), built)


def lenient_timestamp(col: Column | str) -> Column:
    """Parse a time written in any of several layouts, like a forgiving date parser.

    Surrounding spaces are ignored; ISO forms may use 'T', carry a fraction of a second
    or a zone designator (the written wall-clock time is kept); slashed dates are read
    day first, or year first when they start with the year.  Texts such as 'NaT', 'n/a'
    or '' and impossible dates such as ``0000-00-00 00:00:00`` give NULL.  The time is
    built from its written fields, so the session time zone never shifts it.
    """
    text = F.trim(_col(col))
    return F.coalesce(*[_from_fields(text, pattern, groups) for pattern, groups in LENIENT_LAYOUTS])
