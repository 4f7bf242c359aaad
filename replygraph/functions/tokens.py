"""The edge-line parsing rule, as built-in column expressions.

A raw line is ``<from> <to> <unix_seconds> [more ...]``. It is split at every
single space (U+0020) and empty tokens are kept, so a doubled space shifts the
later tokens. A token is usable when, after trimming the characters U+0000 to
U+0020 from both ends, it is an optional ``+`` or ``-`` followed by ASCII digits
and fits a signed 64-bit integer. Anything else, or a missing token, is null.
The rule never raises, whatever the session's ANSI setting, because it relies on
``try_cast`` behind an explicit pattern check.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from both ends of a token: U+0000 through U+0020.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+$"
# A usable integer token after trimming: optional sign, then ASCII digits only.
_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
# Largest whole-second count whose microsecond timestamp fits in 64 bits.
_MAX_SECONDS = 9_223_372_036_854


def line_tokens(value: Column | str, sep: str = " ") -> Column:
    """Split a raw line at every single ``sep``, keeping empty tokens."""
    return F.split(value, "".join(c if c.isalnum() else "\\" + c for c in sep), -1)


def id_token(tokens: Column, index: int) -> Column:
    """Token ``index`` (zero-based) as a bigint, or null when unusable or absent."""
    trimmed = F.regexp_replace(F.get(tokens, index), _EDGE_CONTROL, "")
    return F.when(trimmed.rlike(_SIGNED_DIGITS), trimmed.try_cast("bigint"))


def unix_seconds_to_ts(seconds: Column) -> Column:
    """Whole seconds since 1970-01-01 UTC as a timestamp; null when out of range."""
    return F.when(seconds.between(-_MAX_SECONDS, _MAX_SECONDS), F.timestamp_seconds(seconds))


def parse_line_columns(value: Column | str = "value", sep: str = " ") -> dict[str, Column]:
    """The parsed fields of a line, each possibly null: from_node, to_node, ts, and the ``seconds`` it is made from.

    Seconds beyond the range of timestamps are a usable token but give no ``ts``.
    """
    tokens = line_tokens(value, sep)
    return {
        "from_node": id_token(tokens, 0),
        "to_node": id_token(tokens, 1),
        "ts": unix_seconds_to_ts(id_token(tokens, 2)),
        "seconds": id_token(tokens, 2),
    }
