"""scoutlake: Spark jobs that turn raw football valuation and season-statistics
sources into clean warehouse tables, profile their quality and explain market
value with distributed regressions.

Subpackages:

- ``sources``: declared schemas, readers and writers for the raw tables.
- ``functions``: column expressions (names, dates, recoding, rounding).
- ``operators``: reusable DataFrame operators (null profiles, exact and
  approximate quantiles, moment-based least squares, fuzzy matching).
- ``plans``: the jobs themselves, each a function returning a DataFrame.
- ``streaming``: Structured Streaming versions of the valuation jobs.
"""

__version__ = "0.1.0"
