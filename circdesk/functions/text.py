"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: with (?U), \s is Unicode White_Space (tab, CR/LF, no-break space,
# em space, ideographic space, ...); \x1c-\x1f are the information separators
# that a Python-style strip also removes.
_WS = r"[\s\x{1c}-\x{1f}]"
_OUTER_WS = rf"(?U)^{_WS}+|{_WS}+$"


# The same characters as a list: Unicode White_Space (tab, LF, VT, FF, CR, space,
# NEL, no-break space, ogham space, U+2000-U+200A, line and paragraph separators,
# narrow no-break space, medium mathematical space, ideographic space) plus the
# information separators U+001C-U+001F.
WHITESPACE_CHARS = (
    "\t", "\n", "\x0b", "\x0c", "\r", " ", "\x1c", "\x1d", "\x1e", "\x1f", "\x85", "\xa0", "\u1680",
    "\u2000", "\u2001", "\u2002", "\u2003", "\u2004", "\u2005", "\u2006", "\u2007", "\u2008", "\u2009",
    "\u200a", "\u2028", "\u2029", "\u202f", "\u205f", "\u3000",
)


def strip_outer_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; inner text and NULL are kept.

    ``trim`` only removes ASCII spaces, so a regex is used instead, and only on
    values whose first or last character is whitespace (a cheap test), so clean
    values skip the regex.  Text that is all whitespace becomes the empty string.
    """
    c = F.col(col) if isinstance(col, str) else col
    ws = list(WHITESPACE_CHARS)
    padded = F.substring(c, 1, 1).isin(ws) | F.substring(c, -1, 1).isin(ws)
    return F.when(padded, F.regexp_replace(c, _OUTER_WS, "")).otherwise(c)
