"""Date and time parsing for the feeds' formats, strict about what counts as a date."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"
#: Month-year text as the scraper feed writes it: a three-letter English month, a space, four digits.
MONTH_YEAR = r"^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4}$"
EPOCH_MICROS = 0


def ts_literal(moment: datetime) -> Column:
    """A timestamp literal for an aware datetime, independent of any time zone setting."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    micros = int(moment.timestamp()) * 1_000_000 + moment.microsecond
    return F.timestamp_micros(F.lit(micros))


def date_literal(moment: datetime) -> Column:
    """The UTC calendar date of ``moment`` as a date literal."""
    if moment.tzinfo is not None:
        moment = moment.astimezone(timezone.utc)
    return F.lit(moment.date())


def epoch() -> Column:
    return F.timestamp_micros(F.lit(EPOCH_MICROS))


def parse_instant(s: Column) -> Column:
    """An ISO 8601 instant, or a yyyy-MM-dd date at midnight UTC; anything else gives null."""
    return (
        F.when(s.rlike(ISO_DATE), F.try_to_timestamp(s, F.lit("yyyy-MM-dd")))
        .when(s.rlike(ISO_INSTANT), s.try_cast("timestamp"))
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC (the session zone is pinned to UTC)."""
    return F.to_date(ts)


def instant_text(ts: Column, raw: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss+00' for a parsed instant, else the raw text."""
    return F.coalesce(F.concat(F.date_format(ts, "yyyy-MM-dd HH:mm:ss"), F.lit("+00")), raw)


def parse_month_year(s: Column) -> Column:
    """First day of the month for 'Jan 2020'-style text; '2019', 'October 2024' and 'Present' give null."""
    return F.when(s.rlike(MONTH_YEAR), F.try_to_date(s, "MMM yyyy"))
