"""Parsing the export's date text and building integer date keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The export writes dates as M/d/yyyy H:mm, e.g. 1/31/2018 22:56.
DATE_TEXT = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"


def parse_export_timestamp(text: Column) -> Column:
    """Read ``M/d/yyyy H:mm`` text as a zone-less timestamp.

    Empty, NULL or malformed text and impossible dates (31/31, 25:61) give
    NULL instead of failing the job. The result does not depend on the
    session time zone.
    """

    def part(i: int) -> Column:
        return F.regexp_extract(text, DATE_TEXT, i).try_cast("int")

    return F.when(
        text.rlike(DATE_TEXT),
        F.try_make_timestamp_ntz(part(3), part(1), part(2), part(4), part(5), F.lit(0)),
    )


def parse_timestamp(text: Column, fmt: str | None = None) -> Column:
    """Parse date text as a zone-less timestamp; bad text gives NULL and the row stays.

    Without ``fmt`` (or with the export's ``M/d/yyyy H:mm``) the time-zone-free
    parser above is used; any other Java date pattern goes through Spark's
    ``try_to_timestamp`` and is then read as local time.
    """
    if fmt is None or fmt == "M/d/yyyy H:mm":
        return parse_export_timestamp(text)
    return F.try_to_timestamp(text, F.lit(fmt)).cast("timestamp_ntz")


def date_key(ts: Column) -> Column:
    """Integer yyyymmdd key of a date or timestamp; NULL stays NULL."""
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def key_year(key: Column) -> Column:
    return (key / 10000).cast("int")


def key_month(key: Column) -> Column:
    return ((key / 100).cast("int") % 100).cast("int")
