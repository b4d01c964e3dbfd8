"""Dates, league labels, ratios and rounding."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# League slugs of the five big leagues and the labels the stat source uses.
BIG_LEAGUES = {
    "premier-league": "Premier League",
    "serie-a": "Serie A",
    "laliga": "La Liga",
    "bundesliga": "Bundesliga",
    "ligue-1": "Ligue 1",
}

# A date is text yyyy-MM-dd, optionally followed by a time of day.
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$"


def valid_date(col: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` (optionally with a time) naming a real day.

    Anything else, including impossible days such as 2019-02-30, is null.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(DATE_TEXT),
                  F.substring(c, 1, 10).try_cast("date"))


def league_label(col: Column | str, mapping: dict[str, str] = BIG_LEAGUES) -> Column:
    """Relabel a league slug; slugs outside the mapping give null."""
    c = F.col(col) if isinstance(col, str) else col
    pairs = []
    for slug, label in mapping.items():
        pairs += [F.lit(slug), F.lit(label)]
    return F.try_element_at(F.create_map(*pairs), c)


def safe_divide(num: Column, den: Column) -> Column:
    """num / den, null when the denominator is zero or null."""
    return F.when(den != 0, num / den)


def percent(part: Column, total: Column, digits: int | None = None) -> Column:
    """100 * part / total, optionally rounded half to even."""
    value = safe_divide(part.cast("double") * 100.0, total.cast("double"))
    return round_half_even(value, digits) if digits is not None else value


def round_half_even(col: Column, digits: int) -> Column:
    """Round the scaled double to the nearest even, as pandas does
    (0.125 -> 0.12, where Spark's ``round`` gives 0.13)."""
    scale = float(10 ** digits)
    return F.rint(col * scale) / scale


def null_count(cols: Iterable[str]) -> Column:
    """Number of null cells among the columns of one row."""
    terms = [F.col(c).isNull().cast("long") for c in cols]
    return sum(terms[1:], terms[0]) if terms else F.lit(0).cast("long")


def row_label(name: Column, season: Column) -> Column:
    """``name (season)``; null if either part is null."""
    return F.concat(name, F.lit(" ("), season, F.lit(")"))


# A number as text: optional sign, digits with an optional fraction, or a
# fraction alone, optionally with an exponent.
NUMBER_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def to_number(col: Column | str) -> Column:
    """Parse numeric text to double; anything else (``1,234``, ``1d``,
    ``NaN``, junk) becomes null instead of failing the job."""
    c = F.col(col) if isinstance(col, str) else col
    text = c.cast("string")
    return F.when(text.rlike(NUMBER_TEXT), text.try_cast("double"))
