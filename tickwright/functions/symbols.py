"""Ticker normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space: spaces, tabs, line breaks, form feeds.
_EDGE_SPACE = r"^[ \t\n\r\f\u000B]+|[ \t\n\r\f\u000B]+$"


def normalize_symbol(symbol: Column) -> Column:
    """Strip surrounding white space and upper-case; an empty result is null.

    ``trim`` alone would leave tabs and line breaks in place.
    """
    return F.nullif(F.upper(F.regexp_replace(symbol, _EDGE_SPACE, "")), F.lit(""))


def watchlist_entries(tickers: Column) -> Column:
    """Distinct normalised symbols of a comma-separated watchlist setting."""
    cleaned = F.transform(F.split(tickers, ","), normalize_symbol)
    return F.array_distinct(F.filter(cleaned, lambda s: s.isNotNull()))
