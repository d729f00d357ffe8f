"""Date columns: entry date text to epoch seconds, and epoch seconds to text.

All of it is plain Spark SQL and independent of the session time zone: text is
rewritten into one canonical form that carries its own UTC offset before it is
parsed, and formatting works on a zone-less timestamp built from the epoch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, January first.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

# RFC 822 zone names and their UTC offsets.
ZONE_OFFSETS = {
    "GMT": "+00:00", "UT": "+00:00", "UTC": "+00:00", "Z": "+00:00",
    "EST": "-05:00", "EDT": "-04:00", "CST": "-06:00", "CDT": "-05:00",
    "MST": "-07:00", "MDT": "-06:00", "PST": "-08:00", "PDT": "-07:00",
}

# ISO 8601: date, 'T', time with seconds, optional fraction, then Z or an offset.
_ISO = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})(?:\.\d+)?(Z|[+-]\d{2}:\d{2})$"

# RFC 822: optional weekday and comma, day, month, 2- or 4-digit year,
# hh:mm with optional :ss, then a zone name or a +hhmm / -hhmm offset.
_RFC = (
    r"^(?:[A-Za-z]+,\s*)?(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4}|\d{2})\s+"
    r"(\d{2}):(\d{2})(?::(\d{2}))?\s+([A-Za-z]{1,3}|[+-]\d{4})$"
)

def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def _zone_offset(zone: Column) -> Column:
    mapped = F.create_map(*[x for k, v in ZONE_OFFSETS.items() for x in (F.lit(k), F.lit(v))])
    numeric = F.concat(F.substring(zone, 1, 3), F.lit(":"), F.substring(zone, 4, 2))
    return F.when(zone.rlike(r"^[+-]\d{4}$"), numeric).otherwise(
        F.element_at(mapped, F.upper(zone))
    )


def entry_epoch(text: Column) -> Column:
    """Epoch seconds (UTC) of an RFC 822 or ISO 8601 date; null when unparseable.

    Fractions of a second are dropped; two-digit years mean 20yy.
    """
    s = F.trim(text)
    iso = F.concat(
        F.regexp_extract(s, _ISO, 1), F.lit(" "), F.regexp_extract(s, _ISO, 2),
        F.regexp_replace(F.regexp_extract(s, _ISO, 3), "^Z$", "+00:00"),
    )
    year = F.regexp_extract(s, _RFC, 3)
    year4 = F.when(F.length(year) == 2, F.concat(F.lit("20"), year)).otherwise(year)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.lower(F.regexp_extract(s, _RFC, 2)))
    seconds = F.regexp_extract(s, _RFC, 6)
    rfc = F.concat(
        year4, F.lit("-"), F.lpad(month.cast("string"), 2, "0"), F.lit("-"),
        F.lpad(F.regexp_extract(s, _RFC, 1), 2, "0"), F.lit(" "),
        F.regexp_extract(s, _RFC, 4), F.lit(":"), F.regexp_extract(s, _RFC, 5), F.lit(":"),
        F.when(seconds == "", F.lit("00")).otherwise(seconds),
        _zone_offset(F.regexp_extract(s, _RFC, 7)),
    )
    canonical = (
        F.when(s.rlike(_ISO), iso)
        .when(s.rlike(_RFC) & (month > 0), rfc)
    )
    ts = F.try_to_timestamp(canonical, F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    return F.unix_seconds(ts)


def utc_timestamp_ntz(epoch_seconds: Column) -> Column:
    """A zone-less timestamp holding the UTC wall time of an epoch second."""
    return F.timestamp_add("SECOND", epoch_seconds, _epoch_ntz())


def format_datestr(epoch_seconds: Column) -> Column:
    """``dd-MM-yyyy HH:mm`` in UTC; seconds are dropped."""
    return F.date_format(utc_timestamp_ntz(epoch_seconds), "dd-MM-yyyy HH:mm")


def utc_day(epoch_seconds: Column) -> Column:
    """The UTC calendar date of an epoch second."""
    return F.to_date(utc_timestamp_ntz(epoch_seconds))
