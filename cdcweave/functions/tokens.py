"""Multi-value marker text and the token transforms built on it.

Marker text lists a field's cells as ``m:v`` for the first sub-value of value
``m`` and ``sK:v`` for sub-value ``K`` of the open value, joined by ``#``:
``1:1.5#3:3.5`` or ``1:100#s2:200#2:300``.  Tokens are the non-empty texts
between markers, so gaps and empty cells do not count.  There is no escape:
a ``#`` inside a value splits it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A marker at the start of the text: optional 's', digits, ':'.
LEAD_MARKER = r"^s?[0-9]+:"
# That, or a separator with an optional marker behind it; splitting on it yields tokens (and empty strings).
TOKEN_SPLIT = r"(^s?[0-9]+:|#(s?[0-9]+:)?)"
# Looser separator of the inputter history: the marker digits may be missing.
LOOSE_SEPARATOR = r"#(s?[0-9]*:)?"
# Longest inputter history kept, in characters.
INPUTTER_HISTORY_LIMIT = 4000


def mv_tokens(marker_text: Column) -> Column:
    """Non-empty tokens of marker text, in order; null for null text."""
    return F.filter(F.split(marker_text, TOKEN_SPLIT), lambda t: t != F.lit(""))


def string_join(marker_text: Column, delimiter: str = " ") -> Column:
    """Tokens joined with a delimiter (a space by default)."""
    return F.array_join(mv_tokens(marker_text), delimiter)


def nth_token(marker_text: Column, n: int) -> Column:
    """The n-th non-empty token (1-based); null when there are fewer."""
    if n < 1:
        raise ValueError("token index must be 1 or more")
    return F.try_element_at(mv_tokens(marker_text), F.lit(n))


def delimited_part(text: Column, delimiter: str = "_", n: int = 2) -> Column:
    """The n-th part of text split at a literal delimiter; null when absent."""
    import re
    return F.try_element_at(F.split(text, re.escape(delimiter)), F.lit(n))


def inputter_history(marker_text: Column) -> Column:
    """History of inputting users from the INPUTTER marker text.

    Pieces between separators are kept even when empty; each maps to its
    second ``_`` part (null without one).  The pieces are joined with spaces
    writing null as ``null``, every ``null `` is deleted and the result is cut
    to 4,000 characters.
    """
    body = F.regexp_replace(marker_text, LEAD_MARKER, "")
    pieces = F.split(body, LOOSE_SEPARATOR)
    users = F.transform(pieces, lambda p: delimited_part(p, "_", 2))
    joined = F.array_join(users, " ", "null")
    cleaned = F.regexp_replace(joined, "null ", "")
    return F.substring(cleaned, 1, INPUTTER_HISTORY_LIMIT)
