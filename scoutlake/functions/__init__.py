"""Column expressions shared by the jobs. All run inside the JVM."""

from scoutlake.functions.text import (CLUB_TERMS, clean_club_name, collapse_spaces,
                                      full_name, strip_space)
from scoutlake.functions.values import (BIG_LEAGUES, league_label, null_count,
                                        percent, round_half_even, row_label,
                                        safe_divide, to_number, valid_date)

__all__ = [
    "CLUB_TERMS", "clean_club_name", "collapse_spaces", "full_name", "strip_space",
    "BIG_LEAGUES", "league_label", "null_count", "percent", "round_half_even",
    "row_label", "safe_divide", "to_number", "valid_date",
]
