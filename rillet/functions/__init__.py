"""Column-level building blocks shared by the operators."""

from rillet.functions.fields import (
    clean_line,
    control_trim,
    decimal_number,
    field,
    integer_number,
    is_strict_int,
    iso_date,
    single_precision_mean,
    split_all,
    split_fields,
    strict_int,
    year_of,
    year_text,
)
from rillet.functions.ladders import age_band, dividend_rating, price_rating
from rillet.functions.text import hashtags, normalise_tag, tokens

__all__ = [
    "age_band",
    "clean_line",
    "control_trim",
    "decimal_number",
    "dividend_rating",
    "field",
    "hashtags",
    "integer_number",
    "is_strict_int",
    "iso_date",
    "normalise_tag",
    "price_rating",
    "single_precision_mean",
    "split_all",
    "split_fields",
    "strict_int",
    "tokens",
    "year_of",
    "year_text",
]
