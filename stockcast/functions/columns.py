"""Column expressions shared by the jobs.

All of them are built from ``pyspark.sql.functions`` so they run inside
whole-stage code generation; none calls back into Python.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockcast.config import ForecastConfig

EXACT = "decimal(38,0)"


def year_window(date_col: str | Column, first_year: int, n_years: int) -> Column:
    """1 January of ``first_year`` up to and including 31 December of the last
    year, written as one half-open range so that it reaches the Parquet scan
    as two pushed filters."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    start = _dt.date(first_year, 1, 1)
    end = _dt.date(first_year + n_years, 1, 1)
    return (c >= F.lit(start)) & (c < F.lit(end))


def eligible_part(part_col: str | Column, cfg: ForecastConfig) -> Column:
    """False for NULL ids and for ids that start with an excluded prefix, in
    any case.  Only the prefix is compared: XTST-1 stays eligible."""
    c = F.col(part_col) if isinstance(part_col, str) else part_col
    low = F.lower(c)
    cond = c.isNotNull()
    for prefix in cfg.excluded_prefixes:
        cond = cond & ~low.startswith(prefix.lower())
    return cond


def starts_with_ignore_case(col: str | Column, prefix: str) -> Column:
    """Literal, case-insensitive prefix test; ``%`` and ``_`` are ordinary
    characters.  NULL never matches."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.lower(c).startswith(prefix.lower()), F.lit(False))


def invoice_number(comment: str | Column) -> Column:
    """The invoice number an issue comment cites.

    The number is read from the 15 characters that start at character 11 (the
    text after ``Invoice # ``): leading blanks and an optional ``+`` are
    skipped and the leading digit run is the number.  Text without a leading
    digit gives 0, a leading minus sign gives NULL, and a NULL comment gives
    NULL.
    """
    c = F.col(comment) if isinstance(comment, str) else comment
    window = F.substring(c, 11, 15)
    digits = F.regexp_extract(window, r"^ *\+?([0-9]+)", 1)
    negative = window.rlike(r"^ *-[0-9]")
    return (F.when(c.isNull(), F.lit(None).cast("bigint"))
            .when(digits != "", digits.cast("bigint"))
            .when(negative, F.lit(None).cast("bigint"))
            .otherwise(F.lit(0).cast("bigint")))


def ratio_round(num: Column, den: Column, places: int) -> Column:
    """``round(num / den, places)`` for whole numbers, rounded half away from
    zero on the exact quotient rather than on a binary approximation of it.
    NULL when ``den`` is 0 or NULL."""
    n = num.cast(EXACT)
    d = F.abs(den.cast(EXACT))
    scale = 10 ** places
    # |n|/d*scale rounded half up is the whole quotient of (2*scale*|n| + d) by
    # 2*d.  The quotient is taken as (x - x mod y) / y, which divides exactly,
    # so no decimal rounding happens on the way.
    x = (F.lit(2 * scale).cast(EXACT) * F.abs(n) + d).cast(EXACT)
    y = (F.lit(2).cast(EXACT) * d).cast(EXACT)
    q = ((x - x % y) / y).cast(EXACT)
    negative = (n < 0) != (den.cast(EXACT) < 0)
    signed = F.when(negative, -q).otherwise(q)
    return F.when(d == 0, F.lit(None).cast("double")).otherwise(
        signed.cast("double") / F.lit(float(scale)))


# --- export text -------------------------------------------------------------

_INT_TEXT = r"^[+-]?[0-9]+\z"
_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
_US_DATE_TEXT = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"


def parse_int(text: Column, type_name: str = "bigint") -> Column:
    """Whole number with optional sign after removing surrounding blanks;
    NULL when the text is anything else or out of range."""
    t = F.trim(text)
    return F.when(t.rlike(_INT_TEXT), t.try_cast(type_name))


def parse_decimal_text(text: Column) -> Column:
    """Exact decimal value of money-style text (optional sign, digits,
    optional fraction), or NULL."""
    t = F.trim(text)
    return F.when(t.rlike(_DECIMAL_TEXT), t.try_cast("decimal(38,10)"))


def parse_money(text: Column) -> Column:
    t = F.trim(text)
    return F.when(t.rlike(_DECIMAL_TEXT), t.try_cast("double"))


def parse_rounded_quantity(text: Column) -> Column:
    """Decimal text rounded half to even to a whole number ('2.5' gives 2,
    '3.5' gives 4)."""
    return F.bround(parse_decimal_text(text), 0).try_cast("bigint")


def parse_us_date(text: Column) -> Column:
    """Month/day/year with or without zero padding and a four-digit year;
    NULL unless the text names a real calendar date."""
    t = F.trim(text)
    month = F.regexp_extract(t, _US_DATE_TEXT, 1)
    day = F.regexp_extract(t, _US_DATE_TEXT, 2)
    year = F.regexp_extract(t, _US_DATE_TEXT, 3)
    iso = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(t.rlike(_US_DATE_TEXT), F.try_to_date(iso, "yyyy-MM-dd"))


def date_in_name(name: str | Column) -> Column:
    """The yyyy-MM-dd date written in an export file name, or NULL."""
    c = F.col(name) if isinstance(name, str) else name
    found = F.regexp_extract(c, r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return F.when(found != "", F.try_to_date(found, "yyyy-MM-dd"))
