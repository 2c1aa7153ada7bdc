"""Text normal forms shared by the term tables, lookups and record cleanup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: ASCII spaces and controls,
# the Unicode separators (Z*), the file/group/record/unit separators and NEL.
WHITESPACE_CLASS = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space, Unicode white space included."""
    return F.regexp_replace(col, rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def normal_form(col: Column) -> Column:
    """Lookup key of a text: stripped, then lower case; inner spaces and accents kept."""
    return F.lower(strip_ws(col))


def publication_id(pmid: Column) -> Column:
    """String id of a float publication id, as used for lookups.

    Null or NaN gives 'nan'.  Otherwise the decimal text of the double,
    without exponent and with at least one fractional digit, after which
    every literal '.0' is removed (20001234.0 -> '20001234', 0.0 -> '0').
    """
    text = pmid.cast("string")  # the shortest text that reads back as the same double
    sign = F.regexp_extract(text, "^(-?)", 1)
    whole, part = F.regexp_extract(text, r"^-?(\d+)", 1), F.regexp_extract(text, r"\.(\d+)", 1)
    exponent = F.regexp_extract(text, r"E(-?\d+)$", 1).try_cast("int")
    digits = F.concat(whole, F.when(part == "0", "").otherwise(part))
    point = F.length(whole) + exponent  # digits before the decimal point
    after = F.substring(digits, point + 1, F.length(digits))
    plain = (
        F.when(exponent.isNull(), F.regexp_replace(text, "^-", ""))
        .when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .otherwise(F.concat(F.rpad(digits, point, "0"), F.lit("."), F.when(after == "", "0").otherwise(after)))
    )
    decimal = F.concat(sign, plain)
    usual = (pmid >= 1) & (pmid < 1e15) & (pmid == F.floor(pmid))  # whole numbers need no text work
    return (
        F.when(pmid.isNull() | F.isnan(pmid), F.lit("nan"))
        .when(usual, pmid.cast("long").cast("string"))
        .otherwise(F.replace(decimal, F.lit(".0"), F.lit("")))
    )
