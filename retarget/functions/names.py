"""Rules for user names taken from raw name lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

# ASCII white space: space, tab, new line, vertical tab, form feed, carriage return.
_WS = r"[ \t\n\x0B\f\r]"
_NON_WS = r"[^ \t\n\x0B\f\r]"
_SECOND_TOKEN = rf"^{_WS}*{_NON_WS}+{_WS}+({_NON_WS}+)"
_WELL_FORMED = r"^[a-z][a-z0-9]*\z"
_ONE_REPEATED_CHAR = r"^(.)\1*\z"


def ascii_lower(c: Column) -> Column:
    """Lower-case ASCII letters only; every other character is kept as it is."""
    return F.translate(c, _UPPER, _LOWER)


def second_token(line: Column) -> Column:
    """The second white-space separated token of a line, or null when it has fewer
    than two tokens.  Leading white space is ignored."""
    token = F.regexp_extract(line, _SECOND_TOKEN, 1)
    return F.when(token != "", token)


def is_well_formed_name(name: Column) -> Column:
    """ASCII letters and digits, starting with a letter, and not one character
    repeated (so every one-letter name fails)."""
    return name.rlike(_WELL_FORMED) & ~name.rlike(_ONE_REPEATED_CHAR)
