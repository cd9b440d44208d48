"""Text expressions: Unicode-aware trimming and airline codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# White space as Python's str.isspace defines it: ASCII controls \t-\r and
# \x1c-\x1f, NEL, and the Unicode separator classes (no-break and ideographic
# spaces included).
WS_CLASS = r"[\s\x1c-\x1f\x85\p{Z}]"
WS_ENDS = rf"^{WS_CLASS}+|{WS_CLASS}+$"


def strip_ws(col: Column) -> Column:
    """Remove white space of any kind (Unicode included) at both ends; null stays null.

    ``trim`` only removes spaces, so a regular expression with Unicode classes is used.
    """
    return F.regexp_replace(col, WS_ENDS, "")


def airline_code(callsign: Column) -> Column:
    """Upper-cased first three characters of the stripped callsign when all are letters.

    Anything else (shorter text, a digit or symbol among the three, null) gives "".
    """
    prefix = F.regexp_extract(strip_ws(callsign), r"^(\p{L}{3})", 1)
    return F.coalesce(F.upper(prefix), F.lit(""))
