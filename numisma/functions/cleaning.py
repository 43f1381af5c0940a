"""Cleaning rules for dirty document values: partial dates and bounded decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from numisma.functions import json_values as J

# Largest magnitude a decimal(14,6) face value may have, tested before rounding.
VALUE_LIMIT = "99999999.999999"

# Numbers that fit decimal(38,18) as they are written.
EASY_NUMBER = r"^[+-]?[0-9]{1,20}(\.[0-9]{0,18})?$"

# Texts that mean "no date" once surrounding white space is removed.
NO_DATE_TEXTS = ["", "null", "None"]


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space (Unicode-aware)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def partial_date(raw: Column) -> tuple[Column, Column]:
    """Split a dirty date text into (date, year).

    The year is the first match anywhere of an optional '-' and 1 to 4 ASCII
    digits.  A date exists only when the text starts with a valid yyyy-MM-dd
    with four year digits and a year of at least 1; then the year is its year.
    """
    s = strip_ws(raw)
    blank = s.isNull() | s.isin(NO_DATE_TEXTS)
    year_txt = F.regexp_extract(s, r"-?[0-9]{1,4}", 0)
    year = F.when(~blank & (year_txt != ""), year_txt.try_cast("smallint"))
    head = F.regexp_extract(s, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    date = F.when(~blank & (head != "") & (F.substring(head, 1, 4) != "0000"), F.try_to_date(head, "yyyy-MM-dd"))
    return date, F.when(date.isNotNull(), F.year(date).cast("smallint")).otherwise(year)


def _cut(txt: Column) -> Column:
    """Numeric text as decimal(38,18), with further digits cut off; NULL when not numeric or too large.

    Cutting instead of rounding leaves the only rounding to the column's own
    scale, so a value just below a half is never rounded up twice.
    """
    plain = F.when(txt.rlike(EASY_NUMBER), txt).otherwise(
        F.regexp_extract(J.plain_digits(txt), r"^([+-]?[0-9]*\.?[0-9]{0,18})", 1)
    )
    return F.when(txt.rlike(J.NUMERIC_TEXT), plain.try_cast("decimal(38,18)"))


def bounded_value(txt: Column) -> tuple[Column, Column]:
    """(decimal(14,6) value, warning reason) of a face value given as text.

    NULL with 'out_of_range' when the text is a finite decimal number whose
    magnitude exceeds 99999999.999999 before rounding; NULL with 'unparsable'
    when it is not a decimal number at all; otherwise rounded half up to six
    places, with no reason.  A NULL text gives NULL and no reason.
    """
    numeric = txt.rlike(J.NUMERIC_TEXT)
    wide = _cut(txt)
    limit = F.lit(VALUE_LIMIT).cast("decimal(38,18)")
    # Digits beyond the 18th place were cut; they matter only to a value that equals the limit without them.
    beyond = (F.abs(wide) == limit) & J.plain_digits(txt).rlike(r"\.[0-9]{18}0*[1-9]")
    too_big = numeric & (wide.isNull() | (F.abs(wide) > limit) | beyond)
    value = F.when(numeric & ~too_big, wide.cast("decimal(14,6)"))
    reason = F.when(txt.isNotNull() & value.isNull(), F.when(too_big, "out_of_range").otherwise("unparsable"))
    return value, reason


def rounded(txt: Column, dtype: str) -> Column:
    """Numeric text rounded half up into ``dtype``; NULL when not numeric or out of range."""
    wide = _cut(txt)
    if dtype == "smallint":
        return F.round(wide, 0).try_cast("smallint")
    return wide.try_cast(dtype)
