"""UTC time buckets and ISO-8601 parsing.

Buckets are computed from the instant itself (microseconds since the epoch),
so they are UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_hour(c: Column | str) -> Column:
    """Start of the UTC hour holding the instant; null stays null."""
    micros = F.unix_micros(_col(c))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def utc_date(c: Column | str) -> Column:
    """Calendar date of the instant in UTC; null stays null."""
    micros = F.unix_micros(_col(c))
    # The numerator is a whole multiple of a day, so the quotient is exact.
    days = ((micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def hour_of_day(c: Column | str) -> Column:
    """Hour of the day, 0 to 23, of the instant in UTC."""
    return (F.pmod(F.unix_micros(_col(c)), F.lit(_MICROS_PER_DAY)) / F.lit(_MICROS_PER_HOUR)).cast("int")


# A full calendar date and time of day, in extended (2025-09-01T14:32:05) or
# basic (20250901T143205) form, an optional fraction of a second, and an
# optional zone: Z or an offset such as +01:00 (+0100 and +01 are read too).
ISO_INSTANT = (
    r"^(\d{4})-?(\d{2})-?(\d{2})[T ](\d{2}):?(\d{2})(?::?(\d{2})(?:[.,](\d+))?)?"
    r"(Z|z|[+-]\d{2}(?::?\d{2})?)?$"
)


def parse_iso_instant(c: Column | str) -> Column:
    """Parse ISO-8601 text into a UTC timestamp; anything else gives null.

    Text without a zone is read as UTC. Texts such as ``'bad'``, ``''``,
    ``'14:32'`` or ``'2025'`` and impossible dates give null.
    """
    text = F.trim(_col(c))

    def part(i: int) -> Column:
        return F.regexp_extract(text, ISO_INSTANT, i)

    seconds = F.when(part(6) == "", F.lit("00")).otherwise(part(6))
    fraction = F.rpad(F.substring(part(7), 1, 6), 6, "0")
    zone = part(8)
    offset = (
        F.when((zone == "") | (F.upper(zone) == "Z"), F.lit("+00:00"))
        .when(F.length(zone) == 3, F.concat(zone, F.lit(":00")))
        .when(F.length(zone) == 5, F.concat(F.substring(zone, 1, 3), F.lit(":"), F.substring(zone, 4, 2)))
        .otherwise(zone)
    )
    canonical = F.concat(
        part(1), F.lit("-"), part(2), F.lit("-"), part(3), F.lit("T"),
        part(4), F.lit(":"), part(5), F.lit(":"), seconds, F.lit("."), fraction, offset,
    )
    parsed = F.try_to_timestamp(canonical, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))
    return F.when(text.rlike(ISO_INSTANT), parsed)
