"""Text normalisation of category values and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space in the Unicode sense: spaces, tabs, newlines,
# no-break and other Unicode space characters.  ``F.trim`` strips only ' '.
_EDGE_WHITESPACE = r"(?U)^\s+|\s+$"


def trim_ws(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space; NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, _EDGE_WHITESPACE, "")


def lower_trim(c: Column | str) -> Column:
    """Trim, then lower-case (Unicode-aware)."""
    return F.lower(trim_ws(c))


def upper_trim(c: Column | str) -> Column:
    """Trim, then upper-case (Unicode-aware)."""
    return F.upper(trim_ws(c))
