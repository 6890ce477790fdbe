"""Date expressions: mixed-format parsing, month-ends and calendar spines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month abbreviations as written in feeds and tables, January first.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

_RFC822 = r"^[A-Za-z]{3}, (\d{1,2}) ([A-Za-z]{3}) (\d{4}) \d{2}:\d{2}:\d{2} [+-]\d{4}$"
_ISO_Z = r"^(\d{4}-\d{2}-\d{2})T\d{2}:\d{2}:\d{2}Z$"
_ISO_SPACE = r"^(\d{4}-\d{2}-\d{2}) \d{2}:\d{2}:\d{2}$"


def parse_mixed_date(col: Column) -> Column:
    """Calendar date as written in a timestamp string, offset ignored.

    Accepts 'Dow, dd Mon yyyy HH:mm:ss +hhmm', 'yyyy-MM-ddTHH:mm:ssZ' and
    'yyyy-MM-dd HH:mm:ss'. Anything else, including impossible dates, is NULL.
    """
    rfc = F.when(
        col.rlike(_RFC822),
        F.try_to_date(
            F.concat_ws("-", F.regexp_extract(col, _RFC822, 3),
                        F.initcap(F.regexp_extract(col, _RFC822, 2)),
                        F.lpad(F.regexp_extract(col, _RFC822, 1), 2, "0")),
            "yyyy-MMM-dd"),
    )
    iso_z = F.when(col.rlike(_ISO_Z), F.try_to_date(F.regexp_extract(col, _ISO_Z, 1), "yyyy-MM-dd"))
    iso_sp = F.when(col.rlike(_ISO_SPACE),
                    F.try_to_date(F.regexp_extract(col, _ISO_SPACE, 1), "yyyy-MM-dd"))
    return F.coalesce(rfc, iso_z, iso_sp)


def parse_compact_timestamp(col: Column) -> Column:
    """'yyyyMMddTHHmmss' -> timestamp without zone; NULL when unreadable.

    Built from its parts, so no session time zone is involved.
    """
    ok = col.rlike(r"^\d{8}T\d{6}$")

    def part(start: int, n: int) -> Column:
        return F.substring(col, start, n).cast("int")
    return F.when(ok, F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(10, 2), part(12, 2),
                                               part(14, 2)))


def ntz_literal(value) -> Column:
    """A timestamp-without-zone literal from a ``datetime`` (no session time zone applied)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def month_end(col: Column) -> Column:
    return F.last_day(col)


def month_end_from_parts(year: Column, month_name: Column) -> Column:
    """Month-end of an English month abbreviation and a 4-digit year; NULL if either fails."""
    idx = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), month_name)
    ok = year.rlike(r"^\d{4}$") & (idx > 0)
    return F.when(ok, F.last_day(F.make_date(year.cast("int"), idx.cast("int"), F.lit(1))))


def month_ends_between(first: Column, last: Column) -> Column:
    """Array of month-ends from the month of ``first`` to the month of ``last``.

    Steps over month starts (stepping over month-ends drifts after February).
    """
    return F.transform(
        F.sequence(F.trunc(first, "MM"), F.trunc(last, "MM"), F.expr("INTERVAL 1 MONTH")),
        lambda d: F.last_day(d),
    )
