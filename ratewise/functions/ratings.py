"""The rating scale and validity checks for rating-log rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The valid star ratings: half steps from 0.5 to 5.0.
RATING_LEVELS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]

# Star values shown as whole stars; every other level is a half star.
WHOLE_STARS = [1.0, 2.0, 3.0, 4.0, 5.0]


def on_scale(rating: Column) -> Column:
    """True when the rating is one of the half-star levels (null stays null)."""
    return rating.isin(RATING_LEVELS)


def star_band(rating: Column) -> Column:
    return F.when(rating.isin(WHOLE_STARS), F.lit("Whole")).otherwise(F.lit("Half"))


def is_valid_rating_row(user_id: Column, item_id: Column, rating: Column, ts: Column) -> Column:
    """A log row that can enter analysis: keys and time present, rating on the scale."""
    return (
        user_id.isNotNull()
        & item_id.isNotNull()
        & ts.isNotNull()
        & F.coalesce(on_scale(rating), F.lit(False))
    )
