"""Threshold ladders: the two rating scales and the age bands.

Each ladder is one CASE expression. A null input gives a null output, so a
missing metric is never mistaken for the lowest rating.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Price stability: upper edges of per_variance (percent) for ratings 10 down to 1;
# above 50 rates 0. Bands include their upper edge.
PRICE_EDGES = (5.0, 10.0, 15.0, 20.0, 25.0, 30.0, 35.0, 40.0, 45.0, 50.0)

# Dividend payout: lower edges of the yearly dividend total for ratings 10 down to 1;
# below 0.1 rates 0. Bands include their lower edge. Written as double literals,
# never computed as k * 0.1, which differs for k = 3, 6 and 7.
DIVIDEND_EDGES = (1.0, 0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1)

# Age bands: band 0 up to 20, band 1 from 21 to 30, band 2 above.
AGE_BAND_EDGES = (20, 30)


def price_rating(per_variance: Column) -> Column:
    """10 for per_variance <= 5, 9 for <= 10, ... 1 for <= 50, 0 above; null stays null."""
    expr = None
    for rating, edge in zip(range(10, 0, -1), PRICE_EDGES):
        cond = per_variance <= F.lit(edge)
        expr = F.when(cond, F.lit(rating)) if expr is None else expr.when(cond, F.lit(rating))
    return expr.when(per_variance.isNotNull(), F.lit(0))


def dividend_rating(final_dividend: Column) -> Column:
    """10 for final_dividend >= 1, 9 for >= 0.9, ... 1 for >= 0.1, 0 below; null stays null."""
    expr = None
    for rating, edge in zip(range(10, 0, -1), DIVIDEND_EDGES):
        cond = final_dividend >= F.lit(edge)
        expr = F.when(cond, F.lit(rating)) if expr is None else expr.when(cond, F.lit(rating))
    return expr.when(final_dividend.isNotNull(), F.lit(0))


def age_band(age: Column) -> Column:
    """0 for age <= 20 (zero and negatives included), 1 for 21..30, 2 above; null stays null."""
    low, high = AGE_BAND_EDGES
    return (
        F.when(age <= F.lit(low), F.lit(0))
        .when(age <= F.lit(high), F.lit(1))
        .when(age.isNotNull(), F.lit(2))
    )
