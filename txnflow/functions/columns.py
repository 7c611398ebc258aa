"""Scalar column helpers: text decoding, strict dates, UUID shape and money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnflow.schema import MONEY

# A UUID: 8-4-4-4-12 hexadecimal digits with hyphens, either letter case, nothing else.
UUID_PATTERN = r"\A[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"

# A calendar date written as yyyy-MM-dd and nothing else.
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c: Column | str) -> Column:
    """Bytes to text as UTF-8; each invalid byte sequence becomes U+FFFD, null stays null."""
    return F.call_function("make_valid_utf8", _col(c).cast("string"))


def is_uuid(c: Column | str) -> Column:
    """True when the text has the UUID shape; false for null."""
    c = _col(c)
    return F.coalesce(c.rlike(UUID_PATTERN), F.lit(False))


def strict_date(c: Column | str) -> Column:
    """Text read strictly as yyyy-MM-dd into a date; anything else, impossible days included, is null."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def strict_date_timestamp(c: Column | str) -> Column:
    """Text read strictly as yyyy-MM-dd into the timestamp of that day's 00:00 UTC.

    The offset is part of the parsed text, so the result does not depend on the
    session time zone. Invalid dates give null and never fail the job.
    """
    c = _col(c)
    return F.when(
        c.rlike(DATE_PATTERN),
        F.try_to_timestamp(F.concat(c, F.lit("T00:00:00Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
    )


def utc_date(c: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / F.lit(86400)).cast("int"))


def money(c: Column | str) -> Column:
    """A parsed JSON number as decimal(18,2), half up; null when it does not fit."""
    return _col(c).try_cast(MONEY)
