"""Timestamp parsing for bar times.

Bar times are wall-clock values: a vendor's zone offset is dropped without
converting to UTC, so ``2024-10-14 09:00:00-04:00`` is stored as
``2024-10-14 09:00:00``. All parsing here is textual followed by a cast to
TIMESTAMP_NTZ, so no result depends on the session time zone, and every
parser returns NULL instead of failing so that callers decide whether bad
text drops a row, ends a response or fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date and time with a space or T separator and an optional fraction.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$"
# Month-first text such as 1/2/2024 9:00 (seconds optional).
MONTH_FIRST = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})(:(\d{2}))?$"
# Text before a trailing zone offset (+HH:MM, -HHMM or Z).
OFFSET_SUFFIX = r"^(.*?)(([+-])(\d{2}):?(\d{2})|Z)?$"
# The trailing zone offset alone.
OFFSET_ONLY = r"(Z|[+-]\d{2}:?\d{2})$"
# ISO date and time with or without a zone offset.
ISO_WITH_OFFSET = ISO_DATETIME.removesuffix("$") + OFFSET_ONLY.replace("$", "?$")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_iso_datetime(c: Column | str) -> Column:
    """True when the text is a valid ISO date-time (space or T, optional fraction)."""
    c = _col(c)
    return c.rlike(ISO_DATETIME) & c.try_cast("timestamp_ntz").isNotNull()


def iso_datetime(c: Column | str, keep_fraction: bool = True) -> Column:
    """Parse ISO date-time text; anything else gives NULL.

    With ``keep_fraction=False`` the fraction of a second is cut, not rounded,
    so ``09:00:00.750`` gives ``09:00:00``.
    """
    c = _col(c)
    text = c if keep_fraction else F.substring(c, 1, 19)
    return F.when(c.rlike(ISO_DATETIME), text.try_cast("timestamp_ntz"))


def month_first_datetime(c: Column | str) -> Column:
    """Parse month-first ``M/D/YYYY H:MM[:SS]`` text; anything else gives NULL."""
    c = _col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(c, MONTH_FIRST, i)

    seconds = F.when(part(7) == "", F.lit("00")).otherwise(part(7))
    iso = F.concat(
        part(3), F.lit("-"), F.lpad(part(1), 2, "0"), F.lit("-"), F.lpad(part(2), 2, "0"),
        F.lit(" "), F.lpad(part(4), 2, "0"), F.lit(":"), part(5), F.lit(":"), seconds,
    )
    return F.when(c.rlike(MONTH_FIRST), iso.try_cast("timestamp_ntz"))


def mixed_datetime(c: Column | str, strict: bool = False, what: str = "DateTime") -> Column:
    """ISO (fraction kept) or month-first text, chosen row by row.

    NULL stays NULL. With ``strict=True`` any other text fails the job with a
    message naming the value, which is how a backfill treats its history.
    """
    c = _col(c)
    parsed = F.coalesce(iso_datetime(c, keep_fraction=True), month_first_datetime(c))
    if not strict:
        return parsed
    bad = c.isNotNull() & parsed.isNull()
    message = F.concat(F.lit(f"unparseable {what}: "), c)
    return F.when(bad, F.raise_error(message).cast("timestamp_ntz")).otherwise(parsed)


def whole_seconds(c: Column | str) -> Column:
    """Cut a TIMESTAMP_NTZ to whole seconds without rounding, zone-independently."""
    c = _col(c)
    return F.substring(c.cast("string"), 1, 19).try_cast("timestamp_ntz")


def strip_offset(c: Column | str, keep_fraction: bool = True) -> Column:
    """Wall-clock time written before a zone offset, not converted to UTC."""
    c = _col(c)
    # A cast to TIMESTAMP_NTZ ignores the offset, but takes no text whose offset is beyond 18 hours.
    text = c if keep_fraction else F.substring(c, 1, 19)
    at_once = F.when(c.rlike(ISO_WITH_OFFSET), text.try_cast("timestamp_ntz"))
    return F.coalesce(at_once, iso_datetime(F.regexp_replace(c, OFFSET_ONLY, ""), keep_fraction=keep_fraction))


def offset_minutes(c: Column | str) -> Column:
    """Signed offset in minutes (``-04:00`` gives -240, ``Z`` gives 0, none gives NULL)."""
    c = _col(c)
    sign = F.regexp_extract(c, OFFSET_SUFFIX, 3)
    hours = F.regexp_extract(c, OFFSET_SUFFIX, 4)
    minutes = F.regexp_extract(c, OFFSET_SUFFIX, 5)
    magnitude = hours.try_cast("int") * 60 + minutes.try_cast("int")
    suffix = F.regexp_extract(c, OFFSET_SUFFIX, 2)
    return (
        F.when(suffix == "Z", F.lit(0))
        .when(sign == "-", -magnitude)
        .when(sign == "+", magnitude)
    ).cast("int")


def utc_from_offset(wall_clock: Column, minutes: Column) -> Column:
    """The instant as zone-less UTC: wall clock minus its offset."""
    return F.timestamp_add("MINUTE", -minutes, wall_clock)


def utc_datetime(c: Column | str) -> Column:
    """The instant that time text with a zone offset names, as zone-less UTC; without an offset it is taken as UTC.

    The session zone has to be UTC, as :func:`barkeep.session.configure` sets it.
    """
    c = _col(c)
    at_once = F.when(c.rlike(ISO_WITH_OFFSET), c.try_cast("timestamp").cast("timestamp_ntz"))
    return F.coalesce(at_once, utc_from_offset(strip_offset(c), F.coalesce(offset_minutes(c), F.lit(0))))


def canonical_text(c: Column | str) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` for ISO text (fraction dropped), else NULL."""
    c = _col(c)
    return F.when(
        is_iso_datetime(c),
        F.concat(F.substring(c, 1, 10), F.lit(" "), F.substring(c, 12, 8)),
    )
