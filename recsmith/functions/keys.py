"""Repeatable hash buckets and date parsing as native expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names in calendar order, as written in review dates.
MONTHS = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

_MONTH_ALT = "|".join(MONTHS)
# 'Month D, YYYY' with the month in title case and the day without a leading zero.
DAY_DATE_PATTERN = r"^(" + _MONTH_ALT + r") ([1-9]|[12][0-9]|3[01]), ([0-9]{4})\z"
# 'Month YYYY'
MONTH_DATE_PATTERN = r"^(" + _MONTH_ALT + r") ([0-9]{4})\z"


def md5_bucket(seed: int | str, *keys: Column | str, buckets: int = 10_000) -> Column:
    """First 8 hex digits of md5('seed:k1:k2...') as an integer, modulo ``buckets``.

    The bucket depends only on the key values, so a split or sample made with it
    is the same on every run, every partitioning and every engine.
    """
    parts = [F.lit(str(seed))] + [F.col(k).cast("string") if isinstance(k, str) else k.cast("string") for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    as_int = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return F.pmod(as_int, F.lit(buckets)).cast("int")


def _month_number(name: Column) -> Column:
    expr = None
    for i, m in enumerate(MONTHS, start=1):
        expr = F.when(name == m, i) if expr is None else expr.when(name == m, i)
    return expr


def parse_day_date(c: Column | str) -> Column:
    """Parse 'March 3, 2010' into a date; any other form, or an impossible day, gives null."""
    c = F.col(c) if isinstance(c, str) else c
    month = _month_number(F.regexp_extract(c, DAY_DATE_PATTERN, 1))
    day = F.regexp_extract(c, DAY_DATE_PATTERN, 2)
    year = F.regexp_extract(c, DAY_DATE_PATTERN, 3)
    text = F.concat_ws("-", year, F.lpad(month.cast("string"), 2, "0"), F.lpad(day, 2, "0"))
    return F.when(c.rlike(DAY_DATE_PATTERN), text.try_cast("date"))


def parse_month_date(c: Column | str) -> Column:
    """Parse 'March 2010' into the first day of that month; other forms give null."""
    c = F.col(c) if isinstance(c, str) else c
    month = _month_number(F.regexp_extract(c, MONTH_DATE_PATTERN, 1))
    year = F.regexp_extract(c, MONTH_DATE_PATTERN, 2)
    text = F.concat_ws("-", year, F.lpad(month.cast("string"), 2, "0"), F.lit("01"))
    return F.when(c.rlike(MONTH_DATE_PATTERN), text.try_cast("date"))
