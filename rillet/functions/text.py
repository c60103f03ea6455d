"""Tokens and hashtags as Column expressions (all JVM-side, no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Token separators: space, tab, line feed, carriage return and form feed.
# Vertical tab, no-break space and every other character belong to tokens.
SEPARATOR_RUN = "[ \\t\\n\\r\\f]+"

# A hashtag: '#' and a maximal run of Unicode letters, decimal digits and '_'.
HASHTAG = "#[\\p{L}\\p{Nd}_]+"

# Greek small letters with iota subscript and their capitals, eight code points higher, or nine for the last three.
_IOTA_SMALL = "".join(chr(start + i) for start in (0x1F80, 0x1F90, 0x1FA0) for i in range(8)) + "\u1fb3\u1fc3\u1ff3"
_IOTA_CAPITAL = "".join(chr(ord(c) + (8 if ord(c) < 0x1FB0 else 9)) for c in _IOTA_SMALL)


def tokens(line: Column) -> Column:
    """Array of the whitespace-separated tokens of a line, in order; [] for a line without tokens."""
    return F.filter(F.split(line, SEPARATOR_RUN, -1), lambda t: t != F.lit(""))


def simple_upper(text: Column) -> Column:
    """Upper case one character at a time, following simple case mapping.

    A character whose full upper-case form has several characters (such as
    'ß', whose full form is 'SS') keeps its own form, which is its simple
    mapping. Greek letters with iota subscript map to their single capital.
    Pure ASCII text takes the plain ``upper``.
    """
    chars = F.split(F.translate(text, _IOTA_SMALL, _IOTA_CAPITAL), "(?<=.)", -1)
    mapped = F.transform(chars, lambda c: F.when(F.length(F.upper(c)) == 1, F.upper(c)).otherwise(c))
    return F.when(text.rlike("\\A[\\x00-\\x7F]*\\z"), F.upper(text)).otherwise(F.array_join(mapped, ""))


def hashtags(text: Column) -> Column:
    """Array of hashtags in a text, upper-cased ('#valdrin' -> '#VALDRIN'); [] for null text."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(HASHTAG), 0)
    return F.transform(found, lambda t: simple_upper(t))


def normalise_tag(tag: Column) -> Column:
    """The reporting form of a tag given by a user: '#' plus the upper-cased name."""
    name = F.regexp_replace(tag, "\\A#", "")
    return F.concat(F.lit("#"), simple_upper(name))
