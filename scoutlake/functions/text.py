"""Name handling: full names from register parts and club-name cleaning."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Generic words removed from official club names so they come close to the
# stat source's short squad names.
CLUB_TERMS = ("Club", "FC", "SC", "Associazione", "Sportiva", "De", "Royal")

# Unicode white space, in Java regex syntax.
_SPACE = r"(?U)\s"


def strip_space(col: Column) -> Column:
    """Remove white space (any script) at both ends."""
    return F.regexp_replace(col, rf"^{_SPACE}+|{_SPACE}+$", "")


def collapse_spaces(col: Column) -> Column:
    """Split on white space and rejoin with single spaces."""
    return strip_space(F.regexp_replace(col, rf"{_SPACE}+", " "))


def full_name(first: Column | str, last: Column | str, strict: bool = False) -> Column:
    """``first last`` with nulls as empty, trimmed at both ends.

    strict=True gives null when the last name is null, as the valuation
    register does; the lenient form is used when matching stat-table names.
    """
    first_c = F.col(first) if isinstance(first, str) else first
    last_c = F.col(last) if isinstance(last, str) else last
    joined = strip_space(F.concat(F.coalesce(first_c, F.lit("")), F.lit(" "),
                                  F.coalesce(last_c, F.lit(""))))
    if strict:
        return F.when(last_c.isNotNull(), joined)
    return joined


def word_pattern(terms: Iterable[str]) -> str:
    """Case-insensitive whole-word pattern: no letter, digit or underscore of
    any script may touch the word on either side."""
    alternatives = "|".join(re.escape(t) for t in terms)
    return rf"(?iu)(?<![\p{{L}}\p{{N}}_])(?:{alternatives})(?![\p{{L}}\p{{N}}_])"


def clean_club_name(col: Column | str, terms: Iterable[str] = CLUB_TERMS) -> Column:
    """Remove the generic terms as whole words and normalise spacing.

    Null stays null; a name made only of terms becomes ''.
    """
    c = F.col(col) if isinstance(col, str) else col
    return collapse_spaces(F.regexp_replace(c, word_pattern(terms), ""))
