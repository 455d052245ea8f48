"""Column expressions shared by the operators.

All are built from Spark's own functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinerate.schemas import HIGH_RATING_CUTOFF, REFERENCE_YEAR

# Genres are '|'-separated; split() takes a regular expression, so the bar is bracketed.
PIPE = "[|]"
# The release year: four ASCII digits directly inside parentheses, first occurrence wins.
YEAR_PATTERN = r"\(([0-9]{4})\)"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def genre_pieces(genres="genres") -> Column:
    """The '|'-separated pieces of ``genres``, kept exactly (empty pieces included)."""
    return F.split(col_(genres), PIPE, -1)


def num_genres(genres="genres") -> Column:
    """Number of pieces; ``''`` gives 1 and NULL stays NULL."""
    g = col_(genres)
    return F.when(g.isNotNull(), F.size(genre_pieces(g))).cast("int")


def primary_genre(genres="genres") -> Column:
    """Text before the first '|', or the whole value; NULL stays NULL."""
    return F.substring_index(col_(genres), "|", 1)


def release_year(title="title") -> Column:
    """The first '(dddd)' in the title as an integer, else NULL."""
    year = F.regexp_extract(col_(title), YEAR_PATTERN, 1)
    return F.when(year != "", year.cast("int")).cast("int")


def movie_age(year="release_year", reference_year: int = REFERENCE_YEAR) -> Column:
    """``reference_year - year``; negatives are kept and NULL propagates."""
    return (F.lit(reference_year) - col_(year)).cast("int")


def high_rating(rating="rating", cutoff: int = HIGH_RATING_CUTOFF) -> Column:
    """The label: 1 for a rating of at least ``cutoff``, else 0 (NULL gives 0)."""
    return F.when(col_(rating) >= cutoff, 1).otherwise(0).cast("int")


def gender_encoded(gender="gender") -> Column:
    """1 for exactly ``'F'``; anything else, NULL included, gives 0."""
    return F.when(col_(gender) == "F", 1).otherwise(0).cast("int")


def split_bucket(user_id="user_id", movie_id="movie_id") -> Column:
    """A portable 0..99 bucket derived from the rating key alone.

    ``h = (user_id * 1000003 + movie_id * 7919 + 42) mod (2^31 - 1)`` and
    ``bucket = (h * h mod (2^31 - 1)) mod 100`` in 64-bit integers. It does not depend on file
    layout, partitioning or row order, so the same rows land in the same side on every run and in
    every engine. Training rows have ``bucket < 80``; their fold is ``bucket mod 3``.
    """
    m = F.lit(2147483647)
    h = (col_(user_id) * F.lit(1000003) + col_(movie_id) * F.lit(7919) + F.lit(42)) % m
    return ((h * h) % m % F.lit(100)).cast("int")


def round_half_away(c, digits: int) -> Column:
    """Round half away from zero (Spark's ``round`` is HALF_UP on the decimal value)."""
    return F.round(col_(c), digits)


def utc_time_parts(ts="ts") -> dict[str, Column]:
    """Weekday (1 = Monday .. 7 = Sunday), month and hour of epoch seconds, in UTC.

    Computed from whole days since 1970-01-01 so the session time zone cannot shift them.
    """
    secs = col_(ts)
    day = F.floor(secs / F.lit(86400)).cast("int")
    date = F.date_from_unix_date(day)
    return {
        "weekday": (F.weekday(date) + 1).cast("int"),
        "month": F.month(date).cast("int"),
        "hour": F.floor(F.pmod(secs, F.lit(86400)) / F.lit(3600)).cast("int"),
    }
