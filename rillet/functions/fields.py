"""Column helpers for comma-separated records and their number fields.

The parsing rules follow the Java conventions the score and price files were
written for: ``String.split`` drops trailing empty fields, ``trim`` removes
every character up to U+0020, and integers are an optional sign followed by
ASCII digits only.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import DateType

# Optional sign and ASCII digits, nothing else (no spaces, no other scripts).
SIGNED_DIGITS = "\\A[+-]?[0-9]+\\z"

# A decimal number with optional sign, fraction and exponent, such as -1.5, .5, 1e3.
DECIMAL_NUMBER = "\\A[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\z"

_CONTROL_EDGES = "\\A[\\x00-\\x20]+|[\\x00-\\x20]+\\z"
_BOM = "\ufeff"  # byte-order mark


def _quoted(sep: str) -> str:
    return "\\Q" + sep + "\\E"


def split_fields(line: Column, sep: str = ",") -> Column:
    """All fields of a line split at each separator, trailing empty fields dropped."""
    trimmed = F.regexp_replace(line, f"(?:{_quoted(sep)})+\\z", "")
    return F.split(trimmed, _quoted(sep), -1)


def split_all(line: Column, sep: str = ",") -> Column:
    """All fields of a line split at each separator, empty trailing fields kept."""
    return F.split(line, _quoted(sep), -1)


def field(fields: Column, n: int) -> Column:
    """The 1-based n-th field, null when the record is shorter."""
    return F.get(fields, n - 1)


def control_trim(text: Column) -> Column:
    """Remove characters up to U+0020 (spaces, tabs, control codes) at both ends."""
    return F.regexp_replace(text, _CONTROL_EDGES, "")


def strict_int(text: Column, type_name: str = "int") -> Column:
    """Parse an optional sign and ASCII digits that fit the type; null otherwise."""
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast(type_name))


def is_strict_int(text: Column, type_name: str = "int") -> Column:
    """True when ``strict_int`` would succeed; false (never null) otherwise."""
    return F.coalesce(strict_int(text, type_name).isNotNull(), F.lit(False))


def decimal_number(text: Column, type_name: str = "float") -> Column:
    """Parse a space-trimmed decimal number (sign, fraction, exponent); null when unreadable."""
    t = F.trim(text)
    value = F.when(t.rlike(DECIMAL_NUMBER), t.try_cast(type_name))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def integer_number(text: Column, type_name: str = "bigint") -> Column:
    """Parse a space-trimmed integer that fits the type; null when unreadable."""
    return strict_int(F.trim(text), type_name)


def clean_line(line: Column) -> Column:
    """Remove one carriage return ending a line and a byte-order mark starting it."""
    no_cr = F.regexp_replace(line, "\\r\\z", "")
    return F.regexp_replace(no_cr, "\\A" + _BOM, "")


def iso_date(text: Column) -> Column:
    """A valid YYYY-MM-DD calendar date as DATE; null for any other text."""
    return F.when(text.rlike("\\A[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"), text.try_cast("date"))


def year_text(date: Column) -> Column:
    """The first four characters of a date written YYYY-MM-DD (text or DATE); null stays null."""
    return F.substring(date.cast("string"), 1, 4)


def single_precision_mean(total: Column, count: Column) -> Column:
    """total / count in single precision, as ``(float) total / count`` computes it."""
    return (total.cast("float") / count.cast("float")).cast("float")


def with_columns_once(df, **columns: Column):
    """Add columns computed once per row.

    The columns come out of a one-element ``inline``, so a later filter on
    expressions built from them is evaluated on the computed values instead
    of being rewritten (pushed below) into copies of the expressions.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def year_of(df, column: str) -> Column:
    """``year_text`` of a column of ``df``, computed without formatting the date when it is a DATE.

    For a DATE in years 0-9999 the first four characters of YYYY-MM-DD are
    the zero-padded year, so the year is taken as a number and padded; other
    years and text dates take the first four characters of the text.
    """
    col = F.col(column)
    if isinstance(df.schema[column].dataType, DateType):
        year = F.year(col)
        return F.when(year.between(0, 9999), F.lpad(year.cast("string"), 4, "0")).otherwise(year_text(col))
    return year_text(col)
