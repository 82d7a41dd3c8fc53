"""Text keys derived from untidy feed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space at either end: spaces, tabs, no-break spaces and the like.
_EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(text: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; interior spaces stay."""
    return F.regexp_replace(_col(text), _EDGE_SPACE, "")


def region_key(region: Column | str) -> Column:
    """Partition key of a district name.

    Edge white space is removed, then the text is lower-cased with the Unicode
    default mapping (no locale), so 'İ' becomes 'i' plus a combining dot and the
    dotless 'ı' stays. Null when nothing remains.
    """
    key = F.lower(strip_space(region))
    return F.when(key != "", key)


def is_blank(text: Column | str) -> Column:
    """True for null, empty or white-space-only text.

    An anchored full match stops at the first non-space character, so long
    texts cost almost nothing.
    """
    t = _col(text)
    return t.isNull() | t.rlike(r"^\p{IsWhite_Space}*$")
